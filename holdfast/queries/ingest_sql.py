"""DuckDB SQL reference queries for the deterministic results of ``ingest``."""

from holdfast.queries.inputs_sql import FEED_LABEL, MEASURE_LIST


def _trim_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^\s+|\s+$', '', 'g')"


def _parse_number_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast({text} AS DOUBLE), NULL)"


def _split_fields_sql(text: str, quote_char: str) -> str:
    """Return SQL that splits ``text`` on unquoted commas.

    Splitting on the quote character yields alternating unquoted and quoted segments.
    """
    replace_unquoted_commas = (
        "lambda part, i: if(i % 2 = 1, replace(part, ',', chr(31)), part)"
    )
    segments = (
        f"list_transform(string_split({text}, {quote_char}), {replace_unquoted_commas})"
    )
    return f"string_split(array_to_string({segments}, {quote_char}), chr(31))"


def _unquote_csv_sql(field: str) -> str:
    return rf"""replace(regexp_replace({field}, '"((?:[^"]|"")*)"?', '\1', 'g'), '""', '"')"""


def _parse_arff_value_sql(field: str) -> str:
    return f"replace(nullif({_trim_sql(field)}, '?'), chr(39), '')"


_SINGLE, _DOUBLE = "''''", "'\"'"

_ARFF_CTES = rf"""
texts AS (SELECT file_name, line_no, {_trim_sql('line_text')} AS text FROM export_lines),
sections AS (SELECT *, min(line_no) FILTER (lower(text) = '@data') OVER (PARTITION BY file_name) AS data_line
             FROM texts WHERE text <> '' AND NOT starts_with(text, '%')),
attributes AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS column_no,
           count(*) OVER (PARTITION BY file_name) AS width, regexp_extract(text, '^\S+\s+(\S+)', 1) AS name,
           regexp_extract(text, '^\S+\s+\S+\s*(.*)', 1) AS kind
    FROM sections WHERE regexp_matches(text, '^@attribute\s', 'i') AND (line_no > data_line) IS NOT TRUE),
records AS (SELECT * FROM sections WHERE line_no > data_line)"""

ARFF_INGEST = f"""
WITH {_ARFF_CTES},
typed AS (SELECT *, lower(kind) IN ('numeric', 'real', 'integer') AS is_number,
                 if(kind LIKE '{{%}}', list_transform({_split_fields_sql('kind[2:-2]', _SINGLE)},
                                                      lambda v: replace({_trim_sql('v')}, chr(39), '')), NULL) AS listed
          FROM attributes),
cut AS MATERIALIZED (SELECT *, {_split_fields_sql('text', _SINGLE)} AS cells FROM records WHERE file_name LIKE '%.arff'),
cells AS (SELECT *, {_parse_arff_value_sql('cells[column_no]')} AS cell FROM cut LEFT JOIN typed USING (file_name))
SELECT file_name, line_no,
       CASE WHEN bool_or(len(cells) IS DISTINCT FROM width) THEN 'field_count'
            WHEN bool_or(is_number AND cell IS NOT NULL AND {_parse_number_sql('cell')} IS NULL) THEN 'bad_number'
            WHEN bool_or(NOT list_contains(listed, cell)) THEN 'bad_nominal' ELSE 'ok' END AS status,
       if(status = 'ok', count(*) - count(cell), NULL) AS null_cells,
       if(status = 'ok', max(try_cast(cell AS DOUBLE)) FILTER (is_number AND name = 'user_account_id'), NULL)
           AS user_account_id,
       if(status = 'ok', max(try_cast(cell AS DOUBLE)) FILTER (is_number AND name = 'user_spendings'), NULL)
           AS user_spendings,
       if(status = 'ok', max(cell) FILTER (NOT is_number AND name = 'tariff'), NULL) AS tariff
FROM cells GROUP BY file_name, line_no"""

ARFF_LENIENT_INGEST = f"""
WITH {_ARFF_CTES},
outputs AS (
    SELECT file_name, width, column_no, name AS column_name, column_no AS source FROM attributes
    UNION ALL
    SELECT file_name, width, width + 1, 'monthly_charges', min(column_no) FILTER (name = 'user_spendings') AS source
    FROM attributes GROUP BY file_name, width HAVING source > 0 AND NOT bool_or(name = 'monthly_charges')),
cut AS MATERIALIZED (SELECT *, string_split(text, ',') AS cells FROM records)
SELECT file_name, line_no, column_no, column_name, {_parse_number_sql('cell')} AS number_value,
       if(number_value IS NULL, nullif(cell, '?'), NULL) AS text_value
FROM (SELECT *, {_trim_sql('cells[source]')} AS cell FROM cut JOIN outputs USING (file_name) WHERE len(cells) <= width)"""

CSV_INGEST = rf"""
WITH cut AS MATERIALIZED (
    SELECT file_name, line_no, {_split_fields_sql('text', _DOUBLE)} AS cells,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') AS text FROM export_lines WHERE file_name LIKE '%.csv')
    WHERE text <> ''),
accepted AS (
    SELECT file_name, r.line_no, generate_subscripts(r.cells, 1) AS column_no, unnest(h.cells) AS name,
           unnest(r.cells) AS raw
    FROM cut r JOIN cut h USING (file_name) WHERE h.is_header AND NOT r.is_header AND len(r.cells) = len(h.cells)),
cells AS (SELECT *, nullif({_unquote_csv_sql('raw')}, '') AS cell, {_parse_number_sql('cell')} AS number FROM accepted)
SELECT file_name, line_no, column_no, {_unquote_csv_sql('name')} AS column_name,
       CASE WHEN count(number) OVER whole < greatest(count(cell) OVER whole, 1) THEN 'string'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) OVER whole
                = count(cell) OVER whole
            THEN 'bigint' ELSE 'double' END AS column_type,
       if(column_type = 'string', NULL, number) AS number_value, if(column_type = 'string', cell, NULL) AS text_value
FROM cells WINDOW whole AS (PARTITION BY file_name, column_no)"""

MIXED_EXPORT_CHURN_RATE = f"""
WITH {_ARFF_CTES},
formats AS (
    SELECT file_name, min(line_no) FILTER (text <> '') AS first_line,
           arg_min(text, line_no) FILTER (text <> '') AS header,
           file_name LIKE '%.arff' OR file_name NOT LIKE '%.csv' AND bool_or(text ILIKE '@relation%') AS is_arff
    FROM texts GROUP BY file_name),
headers AS (
    SELECT *, if(is_arff, declared, list_transform({_split_fields_sql('header', _DOUBLE)}, lambda cell: {_unquote_csv_sql('cell')}))
           AS names
    FROM formats LEFT JOIN (SELECT file_name, list(name ORDER BY column_no) AS declared FROM attributes GROUP BY 1)
        USING (file_name)),
files AS (SELECT *, coalesce(list_position(list_transform(names, lambda name: name ILIKE '%churn%'), true), len(names))
                 AS place
          FROM headers),
cut AS (SELECT file_name, {_split_fields_sql('text', _SINGLE)} AS cells FROM records JOIN files USING (file_name) WHERE is_arff
        UNION ALL
        SELECT file_name, {_split_fields_sql('text', _DOUBLE)} FROM texts JOIN files USING (file_name)
        WHERE NOT is_arff AND text <> '' AND line_no > first_line),
targets AS (
    SELECT *, len(cells) = coalesce(len(names), 0) AS whole, {_trim_sql('cells[place]')} AS cell,
           if(whole, if(is_arff, {_parse_arff_value_sql('cell')}, nullif({_unquote_csv_sql('cell')}, '')), NULL) AS target
    FROM files LEFT JOIN cut USING (file_name))
SELECT file_name, if(is_arff, 'arff', 'csv') AS file_format, names[place] AS target_column,
       count(*) FILTER (whole) AS record_count, count(*) FILTER (NOT whole) AS rejected_count,
       if(count({_parse_number_sql('target')}) = count(target), avg({_parse_number_sql('target')}),
          count(*) FILTER (target IN ('1', 'yes', 'true', 'Yes', 'True')) / record_count) AS churn_rate
FROM targets GROUP BY 1, 2, 3"""


def _parse_json_number_sql(value: str) -> str:
    return f"if(json_type({value}) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast({value} AS DOUBLE), NULL)"


_REPORT_CTES = f"""
reports AS (
    SELECT *, if(json_valid(metrics_json), metrics_json, NULL)::JSON AS report,
           if(json_type(report, 'best_model') = 'VARCHAR', json_extract_string(report, 'best_model'), NULL) AS best,
           json_extract(if(json_valid(churn_rate_json), churn_rate_json, NULL), 'churn_rate') AS rate
    FROM run_reports),
models AS (SELECT *, unnest(list_distinct(json_keys(report, 'metrics'))) AS model FROM reports),
entries AS (SELECT *, json_extract(report, '/metrics/' || model) AS entry,
                   unnest(list_distinct(json_keys(entry))) AS metric FROM models),
figures AS (SELECT *, {_parse_json_number_sql("json_extract(entry, '/' || metric)")} AS metric_value FROM entries)"""

METRICS_REPORT_READ = f"""
WITH {_REPORT_CTES}
SELECT run_id, model, metric, metric_value, model IS NOT DISTINCT FROM best AS is_best,
       {_parse_json_number_sql('rate')} AS churn_rate
FROM figures"""

UNREADABLE_RUN_REPORTS = f"""
WITH {_REPORT_CTES}
SELECT run_id, CASE WHEN metrics_json IS NULL THEN 'absent'
                    WHEN json_type(report) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                    ELSE 'without_metrics' END AS problem
FROM reports WHERE json_type(report, 'metrics') IS DISTINCT FROM 'OBJECT'"""

RUN_CONCLUSIONS = rf"""
WITH {_REPORT_CTES},
scores AS (
    SELECT run_id, max(metric_value) FILTER (model = coalesce(best, 'Unknown') AND metric = 'accuracy')
           AS best_accuracy,
           max(metric_value) FILTER (model = coalesce(best, 'Unknown') AND metric = 'roc_auc') AS best_auc,
           max(metric_value) FILTER (model = 'logistic_regression' AND metric = 'roc_auc') AS baseline
    FROM figures GROUP BY run_id),
lines AS (SELECT run_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT run_id, regexp_split_to_array(importance_csv, '\r?\n') AS parts FROM run_reports)),
predictors AS (
    SELECT run_id, list(regexp_extract(line, '(.*),', 1) ORDER BY weight DESC, place)[:5] AS features
    FROM (SELECT *, {_parse_number_sql("regexp_extract(line, ',([^,]*)$', 1)")} AS weight FROM lines)
    WHERE place > 1 AND weight IS NOT NULL GROUP BY run_id)
SELECT run_id, coalesce(best, 'Unknown') AS best_model, coalesce(best_accuracy, 0) AS accuracy,
       coalesce(best_auc, 0) AS roc_auc,
       if(roc_auc > 0.75, 'GOOD', 'FAIR') AS grade,
       if(baseline > 0, 100 * (roc_auc - baseline) / baseline, 0) AS lift_pct,
       coalesce(features, []) AS top_features
FROM reports LEFT JOIN scores USING (run_id) LEFT JOIN predictors USING (run_id) WHERE json_type(report) = 'OBJECT'"""

SNAPSHOT_UPSERT = f"""
SELECT row_id, delivery_id, user_account_id, sim_serial, tariff, sales_area, auto_reload, customer_note, created_at,
       {MEASURE_LIST} AS measures, churn
FROM (SELECT * FROM subscribers UNION ALL BY NAME SELECT * REPLACE ({FEED_LABEL} AS churn) FROM snapshot_feed)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY created_at DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1"""
