"""Shared DuckDB fragments for the reference SQL of the jobs."""

from signalforge.functions.text import python_whitespace

# Python's white space as a DuckDB string expression.
PY_WS = "(" + " || ".join(f"chr({ord(c)})" for c in python_whitespace()) + ")"

# Strings blanked out, so structural checks cannot be fooled by text inside strings.
_NO_STRINGS = "regexp_replace({x}, '\"(?:[^\"\\\\]|\\\\.)*\"', '\"\"', 'g')"


def strict_json_ok(x: str) -> str:
    """DuckDB condition: x is one standard JSON value. DuckDB also accepts trailing commas and NaN,
    which standard JSON forbids, so those are rejected explicitly outside strings."""
    ns = _NO_STRINGS.format(x=x)
    return (
        f"(coalesce(json_valid({x}), false) AND NOT regexp_matches({ns}, ',\\s*[\\]}}]') "
        f"AND NOT regexp_matches({ns}, '(NaN|Infinity)'))"
    )


# Decoded posts: one row per message with the five fields (strings only from JSON strings,
# timestamp only from JSON integers).
DECODED_POSTS_CTE = f"""
_raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, try(decode(value)) AS s FROM post_messages
),
_obj AS (
  SELECT *, CASE WHEN s IS NOT NULL AND {strict_json_ok('s')} AND json_type(s::JSON) = 'OBJECT'
                 THEN s::JSON END AS j
  FROM _raw
),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
    CASE WHEN json_type(j, '$.post_id') = 'VARCHAR' THEN j->>'$.post_id' END AS post_id,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.timestamp' AS BIGINT) END AS "timestamp",
    CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN j->>'$.source' END AS source,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text,
    CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN j->>'$.author' END AS author,
    j
  FROM _obj
),
tagged AS (
  SELECT *, regexp_extract(text, '\\$([A-Z]{{1,5}})', 1) AS extracted_ticker
  FROM decoded WHERE text IS NOT NULL AND regexp_matches(text, '\\$([A-Z]{{1,5}})')
)"""

# Parsed completions of the latest reply per message, and exploded signal rows.
def parsed_replies_cte(source: str) -> str:
    """CTE ``parsed`` over ``source`` (needs columns http_status, completion) and ``exploded``."""
    return f"""
_called AS (
  SELECT *, coalesce(http_status = 200 AND completion IS NOT NULL, false) AS called FROM {source}
),
_split AS (
  SELECT *,
    CASE WHEN called THEN
      CASE WHEN regexp_matches(completion, '(?s)<think>(.*?)</think>')
           THEN trim(regexp_extract(completion, '(?s)<think>(.*?)</think>', 1), {PY_WS})
           ELSE 'No reasoning generated.' END END AS reasoning,
    CASE WHEN called THEN trim(regexp_replace(completion, '(?s)<think>.*?</think>', '', 'g'), {PY_WS}) END AS body
  FROM _called
),
_checked AS (
  SELECT *, CASE WHEN called AND {strict_json_ok('body')} THEN body::JSON END AS bj FROM _split
),
parsed AS (
  SELECT *,
    CASE WHEN NOT called THEN 'backend_error'
         WHEN json_type(bj) = 'OBJECT' THEN 'parsed'
         WHEN json_type(bj) = 'ARRAY'
              AND len(list_filter(json_extract(bj, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0 THEN 'parsed'
         ELSE 'format_error' END AS status,
    CASE WHEN json_type(bj) = 'OBJECT' THEN [bj]
         WHEN json_type(bj) = 'ARRAY' THEN json_extract(bj, '$[*]') END AS sigs
  FROM _checked
),
_elems AS (
  SELECT p.*, u.pos AS signal_pos, u.e
  FROM parsed p,
  LATERAL (
    SELECT (generate_subscripts(CASE WHEN p.status = 'parsed' AND len(p.sigs) > 0 THEN p.sigs ELSE [NULL::JSON] END, 1) - 1) AS pos,
           unnest(CASE WHEN p.status = 'parsed' AND len(p.sigs) > 0 THEN p.sigs ELSE [NULL::JSON] END) AS e
  ) u
),
exploded AS (
  SELECT *,
    CASE WHEN status = 'backend_error' THEN 'ERROR'
         WHEN status = 'parsed' AND e IS NOT NULL AND json_type(e, '$.ticker') = 'VARCHAR' THEN e->>'$.ticker'
         ELSE 'UNKNOWN' END AS ticker,
    CASE WHEN status = 'parsed' AND e IS NOT NULL THEN coalesce(
           CASE WHEN json_type(e, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e->>'$.sentiment')::DOUBLE
                WHEN json_type(e, '$.sentiment') = 'VARCHAR' THEN TRY_CAST(e->>'$.sentiment' AS DOUBLE) END, 0.0)
         ELSE 0.0 END AS sentiment,
    CASE WHEN status = 'backend_error' THEN 'API Failure'
         WHEN status = 'parsed' AND e IS NOT NULL AND json_type(e, '$.reasoning') = 'VARCHAR' THEN e->>'$.reasoning'
         ELSE 'No reasoning provided.' END AS sig_reasoning,
    CASE WHEN status <> 'parsed' THEN status
         WHEN e IS NOT NULL AND json_type(e, '$.ticker') = 'VARCHAR'
              AND (CASE WHEN json_type(e, '$.sentiment') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e->>'$.sentiment')::DOUBLE
                        WHEN json_type(e, '$.sentiment') = 'VARCHAR' THEN TRY_CAST(e->>'$.sentiment' AS DOUBLE) END)
                  BETWEEN -1.0 AND 1.0
         THEN 'ok' ELSE 'incomplete' END AS sig_status
  FROM _elems
)"""


LATEST_REPLY_CTE = """
latest_reply AS (
  SELECT kafka_partition, kafka_offset, http_status, completion FROM (
    SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY attempt DESC, reply_id DESC) AS rn
    FROM model_replies) WHERE rn = 1
)"""


def stored_signals_cte(deduplicate: bool) -> str:
    """CTE ``stored``: tagged posts (optionally only the latest delivery per post) scored by their reply."""
    if deduplicate:
        posts = """
_posts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id, "timestamp", source, text, author
                                 ORDER BY kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS _rn
    FROM tagged) WHERE _rn = 1
),"""
    else:
        posts = "\n_posts AS (SELECT * FROM tagged),"
    return f"""{DECODED_POSTS_CTE},{LATEST_REPLY_CTE},{posts}
_joined AS (
  SELECT p.kafka_partition, p.kafka_offset, p.post_id, p."timestamp", p.source, p.text, p.extracted_ticker,
         r.http_status, r.completion
  FROM _posts p LEFT JOIN latest_reply r USING (kafka_partition, kafka_offset)
),{parsed_replies_cte('_joined')},
stored AS (
  SELECT kafka_partition, kafka_offset, signal_pos::INTEGER AS signal_pos, post_id, source, text, extracted_ticker,
         ticker AS llm_ticker, sentiment AS sentiment_score, sig_reasoning AS llm_reasoning,
         CASE WHEN "timestamp" IS NOT NULL THEN make_timestamp("timestamp" * 1000000) END AS signal_ts,
         sig_status AS status
  FROM exploded
),
good AS (SELECT * FROM stored WHERE status = 'ok' AND signal_ts IS NOT NULL)"""


# One bar per ticker and date (its latest version), with the change from the close before it.
KEPT_BARS_CTE = """
kept AS (
  SELECT ticker, bar_date, bar_ts, close FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, bar_date
                                 ORDER BY bar_ts DESC, close IS NOT NULL DESC, isnan(close) DESC, close DESC) AS rn
    FROM price_bars) WHERE rn = 1
),
chg AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev_close FROM kept
),
chg2 AS (
  SELECT *, CASE WHEN close IS NULL OR prev_close IS NULL OR isnan(close) OR isnan(prev_close) OR prev_close = 0
                 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS change_pct FROM chg
)"""
