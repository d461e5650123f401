WITH specs AS MATERIALIZED (
    SELECT chart_id, column_names, result_rows, previous_spec::JSON AS spec
    FROM chart_requests WHERE CASE WHEN json_valid(previous_spec) THEN json_type(previous_spec) = 'OBJECT' END
), charts AS (
    SELECT *, (spec -> '$.encoding') AS encoding, (spec ->> '$.transform[0].as[*]') AS added,
           coalesce(json_type(spec, '$.transform[0].fold') = 'ARRAY' AND len(added) = 2, false) AS folds,
           list_filter(['xOffset', 'color', 'x', 'y'], lambda channel: (encoding ->> ('$.' || channel || '.type')) = 'nominal')[1] AS nominal
    FROM specs
), folded AS (
    SELECT *, unnest(CASE WHEN folds THEN spec ->> '$.transform[0].fold[*]' ELSE [NULL] END) AS name
    FROM (SELECT * EXCLUDE (result_rows), unnest(result_rows) AS cells FROM charts) WHERE cells IS NOT NULL
), widened AS (
    SELECT chart_id, encoding, nominal,
           CASE WHEN folds THEN list_concat(added, column_names) ELSE column_names END AS fields,
           CASE WHEN folds THEN [name, CASE WHEN name IS NOT NULL THEN cells[list_position(column_names, name)] END] || cells ELSE cells END AS cells
    FROM folded
), marks AS (
    SELECT chart_id, nominal,
           CASE WHEN (encoding ->> '$.x.type') = 'temporal' THEN encoding ->> '$.x.timeUnit' END AS unit,
           list_transform(
               list_transform(
                   ['x', 'xOffset', 'color', CASE WHEN (encoding ->> '$.theta') IS NULL THEN 'y' ELSE 'theta' END, nominal],
                   lambda channel: encoding ->> ('$.' || channel || '.field')
               ),
               lambda field: CASE WHEN field IS NOT NULL THEN cells[list_position(fields, field)] END
           ) AS shown
    FROM widened
), counted AS (
    SELECT chart_id, (count(DISTINCT [shown[5]]) FILTER (nominal IS NOT NULL))::INTEGER AS categories FROM marks GROUP BY 1
)
SELECT chart_id, CASE unit WHEN 'year' THEN left(shown[1], 4) WHEN 'yearmonth' THEN left(shown[1], 7) ELSE shown[1] END AS x,
       shown[2] AS x_offset, shown[3] AS color, count(*) AS source_rows,
       sum(try_cast(shown[4] AS DOUBLE)) FILTER (isfinite(try_cast(shown[4] AS DOUBLE))) AS value,
       categories, categories <= 25 AS drawable
FROM marks JOIN counted USING (chart_id)
GROUP BY ALL
