SELECT record_id, content_id, seconds_taken, subject, course, unit_name
FROM learning_records JOIN course_contents USING (content_id)
