SELECT record_id, epoch_ms(logged_ms) AS logged_at, client.app AS client_app, client.device.form AS client_device_form,
       client.device.screen.width AS client_device_screen_width,
       client.device.screen.height AS client_device_screen_height
FROM (SELECT DISTINCT * FROM learning_records)
