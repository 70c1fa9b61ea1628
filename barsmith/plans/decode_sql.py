"""CTEs that decode vendor payloads field by field, used by the SQL equivalents of the queries."""

from barsmith.plans.common_sql import XREF

_NUMBER = r"""CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END"""

_PROVENANCE = "x.source, x.instrument_id, x.vendor_symbol, v.ingest_seq"


def _parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def _pivot_sql(*columns: str) -> str:
    return ", ".join(
        f"max(number) FILTER (target = '{column}') AS {column}" for column in columns
    )


CSV = rf"""csv_bodies AS (
    SELECT response_id, vendor_symbol, ingest_seq,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN NOT coalesce(contains(body, 'Date,Open,High,Low,Close,Volume'), false)
                THEN 'bad_header' END AS gate,
           [[regexp_replace(cell, '^"(.*)"$', '\1')
             FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
            FOR line IN string_split_regex(body, '\r?\n') IF regexp_matches(line, '\S')] AS lines
    FROM landed_responses WHERE source = 'stooq'
), csv_cells AS (
    SELECT response_id, line_no, lower(name) AS target,
           line[list_position(lines[1], name)] AS cell, {_parse_date_sql("cell")} AS day, {_NUMBER} AS number,
           len(line) > len(lines[1]) OR NOT list_contains(lines[1], name) OR (
               coalesce(cell, '') NOT IN ('', 'N/A', 'NA', 'NaN', 'nan', 'null', 'NULL')
               AND CASE name WHEN 'Date' THEN day IS NULL
                             WHEN 'Volume' THEN try_cast(round(number) AS BIGINT) IS NULL
                             ELSE number IS NULL END) AS is_bad
    FROM csv_bodies, unnest(lines[2:]) WITH ORDINALITY l(line, line_no),
         unnest(['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) n(name)
), csv_lines AS (
    SELECT response_id, bool_or(is_bad) AS is_bad, max(day) FILTER (target = 'date') AS trade_date,
           {_pivot_sql("open", "high", "low", "close", "volume")}
    FROM csv_cells GROUP BY response_id, line_no
), csv_verdicts AS (
    SELECT response_id, vendor_symbol, ingest_seq, len(lines) - 1 AS data_lines,
           coalesce(gate, CASE
               WHEN len(lines) = 1 THEN 'empty'
               WHEN response_id IN (SELECT response_id FROM csv_lines WHERE is_bad) THEN 'malformed'
               ELSE 'ok' END) AS status
    FROM csv_bodies
), stooq_prices AS (
    SELECT {_PROVENANCE}, trade_date, open, high, low, close,
           try_cast(round(volume) AS BIGINT) AS volume
    FROM csv_verdicts v JOIN csv_lines USING (response_id)
    JOIN xref x ON x.source = 'stooq' AND x.vendor_symbol = v.vendor_symbol WHERE status = 'ok'
)"""

JSON = f"""json_bodies AS (
    SELECT response_id, vendor_symbol, ingest_seq, attempt,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS doc
    FROM landed_responses WHERE source = 'alphavantage'
), json_members AS (
    SELECT response_id, key, arg_max_null(value, id) AS member
    FROM json_bodies, json_each(doc) GROUP BY ALL
), json_responses AS (
    SELECT b.*, list(key) AS keys, arg_min(member, key) FILTER (
               key IN ('Time Series (Daily)', 'Time Series (Digital Currency Daily)')
               AND member::VARCHAR NOT IN ('null', '""', '{{}}', '[]')) AS series
    FROM json_bodies b LEFT JOIN json_members USING (response_id) GROUP BY ALL
), json_calls AS (
    SELECT c.response_id, c.vendor_symbol, c.ingest_seq,
           list_has_any(c.keys, ['Note', 'Information'])
               AND NOT list_contains(c.keys, 'Error Message') AS throttled,
           CASE WHEN throttled THEN r.response_id END AS retry_id,
           CASE WHEN throttled THEN r.series ELSE c.series END AS chosen,
           CASE WHEN c.doc IS NULL THEN 'malformed'
                WHEN list_contains(c.keys, 'Error Message') THEN 'vendor_error'
                WHEN throttled AND chosen IS NULL THEN 'throttled' END AS notice
    FROM json_responses c LEFT JOIN json_responses r
      ON r.attempt = 2 AND r.vendor_symbol = c.vendor_symbol AND r.ingest_seq = c.ingest_seq
    WHERE c.attempt = 1
    QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY r.response_id) = 1
), json_days AS (
    SELECT response_id, key AS date_text, arg_max_null(value, id) AS bar
    FROM json_calls, json_each(chosen) WHERE notice IS NULL GROUP BY ALL
), json_fields AS (
    SELECT response_id, date_text, key, arg_max(coalesce(value ->> '$', ''), id) AS given
    FROM json_days, json_each(bar) GROUP BY ALL
), json_cells AS (
    SELECT response_id, date_text, target, coalesce(given, fallback) AS cell, {_NUMBER} AS number,
           json_type(bar) IS DISTINCT FROM 'OBJECT' OR CASE target
               WHEN 'volume' THEN try_cast(trunc(number) AS BIGINT) IS NULL
               ELSE number IS NULL AND lower(cell) <> 'nan' END AS is_bad
    FROM (FROM json_days, (VALUES
        ('1. open', 'open', 'nan'), ('2. high', 'high', 'nan'), ('3. low', 'low', 'nan'),
        ('4. close', 'close', 'nan'), ('5. adjusted close', 'adj_close', 'nan'),
        ('6. volume', 'volume', '0'), ('7. dividend amount', 'dividend', '0'),
        ('8. split coefficient', 'split_coeff', '1')) k(key, target, fallback))
    LEFT JOIN json_fields USING (response_id, date_text, key)
), json_lines AS (
    SELECT response_id, date_text, bool_or(is_bad) AS is_bad, {_parse_date_sql("date_text")} AS trade_date,
           {_pivot_sql("open", "high", "low", "close", "adj_close", "dividend", "split_coeff")},
           try_cast(trunc(max(number) FILTER (target = 'volume')) AS BIGINT) AS volume
    FROM json_cells GROUP BY response_id, date_text
), json_verdicts AS (
    SELECT response_id, vendor_symbol, ingest_seq, retry_id, coalesce(notice, CASE
               WHEN chosen IS NULL THEN 'empty'
               WHEN response_id IN (
                   SELECT response_id FROM json_lines WHERE is_bad OR trade_date IS NULL)
               THEN 'malformed' ELSE 'ok' END) AS status
    FROM json_calls
), alphavantage_prices AS (
    SELECT {_PROVENANCE}, l.* EXCLUDE (response_id, date_text, is_bad)
    FROM json_verdicts v JOIN json_lines l USING (response_id)
    JOIN xref x ON x.source = 'alphavantage' AND x.vendor_symbol = v.vendor_symbol
    WHERE status = 'ok'
)"""

FRAMES = rf"""frame_fields AS (
    SELECT frame_id, feed, ingest_seq, label_no, label,
           regexp_replace(coalesce(label, ''), '^\(''([^'']*)'',.*\)$', '\1') AS field,
           list_position(['trade_date', 'Date', 'date', 'index'], field) AS date_rank
    FROM landed_frames, unnest(column_labels) WITH ORDINALITY l(label, label_no)
), frame_labels AS (
    SELECT *, CASE
        WHEN feed = 'actions' THEN CASE label WHEN 'Date' THEN 'action_date'
            WHEN 'Dividends' THEN 'dividend' WHEN 'Stock Splits' THEN 'split_coeff'
            ELSE 'dropped' END
        WHEN row_number() OVER (PARTITION BY frame_id ORDER BY date_rank NULLS LAST, label_no) = 1
            THEN 'trade_date'
        WHEN lower(field) IN ('open', 'high', 'low', 'close', 'volume') THEN lower(field)
        WHEN lower(field) IN ('adj close', 'adj_close') OR field = 'AdjClose' THEN 'adj_close'
        ELSE 'dropped' END AS target
    FROM frame_fields
), frame_cells AS (
    SELECT frame_id, feed, row_no, label_no, target, line[label_no] AS cell,
           target LIKE '%_date' AS is_date, {_parse_date_sql("cell[:10]")} AS day, {_NUMBER} AS number,
           len(line) IS DISTINCT FROM width OR CASE
               WHEN is_date THEN day IS NULL
               WHEN target = 'dropped' OR lower(coalesce(cell, '')) IN ('', 'nan') THEN false
               WHEN target = 'volume' THEN try_cast(round(number) AS BIGINT) IS NULL
               ELSE number IS NULL END AS is_bad
    FROM (SELECT frame_id, len(column_labels) AS width, line, row_no
          FROM landed_frames, unnest(cells) WITH ORDINALITY r(line, row_no))
    JOIN frame_labels USING (frame_id)
), frame_lines AS (
    SELECT frame_id, bool_or(is_bad) AS is_bad, max(day) FILTER (is_date) AS day,
           {_pivot_sql("open", "high", "low", "close", "adj_close", "dividend", "split_coeff")},
           try_cast(round(max(number) FILTER (target = 'volume')) AS BIGINT) AS volume
    FROM frame_cells GROUP BY frame_id, row_no
), sound_layouts AS (
    SELECT frame_id FROM frame_labels WHERE target <> 'dropped' GROUP BY frame_id, feed
    HAVING count(*) = count(DISTINCT target) AND (feed = 'prices' OR count(*) = 3)
), frame_verdicts AS (
    SELECT frame_id, feed, vendor_symbol, ingest_seq, fetched_at,
           coalesce(len(cells), 0) AS landed_rows,
           CASE WHEN coalesce(len(cells), 0) = 0 THEN 'empty'
                WHEN frame_id NOT IN (FROM sound_layouts)
                  OR frame_id IN (SELECT frame_id FROM frame_lines WHERE is_bad) THEN 'malformed'
                ELSE 'ok' END AS status
    FROM landed_frames WHERE feed IN ('prices', 'actions')
), kept_lines AS (
    SELECT * FROM frame_verdicts JOIN frame_lines USING (frame_id)
    WHERE status = 'ok' AND (feed = 'actions' OR fetched_at::DATE - day BETWEEN 1 AND 740)
), yahoo_prices AS (
    SELECT {_PROVENANCE}, day AS trade_date, open, high, low, close, adj_close, volume,
           NULL::VARCHAR AS currency
    FROM kept_lines v JOIN xref x ON x.source = 'yahoo' AND x.vendor_symbol = v.vendor_symbol
    WHERE feed = 'prices'
), yahoo_actions AS (
    SELECT {_PROVENANCE}, day AS action_date, dividend, split_coeff
    FROM kept_lines v JOIN xref x ON x.source = 'yahoo' AND x.vendor_symbol = v.vendor_symbol
    WHERE feed = 'actions'
)"""

ALL_FEEDS = f"""{XREF}, {CSV}, {JSON}, {FRAMES}, landed_rows AS (
    SELECT 'yahoo_prices' AS feed, * FROM yahoo_prices
    UNION ALL BY NAME SELECT 'stooq_prices' AS feed, * FROM stooq_prices
    UNION ALL BY NAME SELECT 'yahoo_actions' AS feed, * FROM yahoo_actions
    UNION ALL BY NAME SELECT 'alphavantage_prices' AS feed, * FROM alphavantage_prices
), verdicts AS (
    SELECT 'stooq_prices' AS feed, 'stooq' AS source, response_id AS payload_id, vendor_symbol,
           ingest_seq, status FROM csv_verdicts
    UNION ALL SELECT 'alphavantage_prices', 'alphavantage', response_id, vendor_symbol, ingest_seq,
           status FROM json_verdicts
    UNION ALL SELECT 'yahoo_' || feed, 'yahoo', frame_id, vendor_symbol, ingest_seq, status
    FROM frame_verdicts
)"""
