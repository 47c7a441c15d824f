"""Pieces of DuckDB SQL that the statements beside the queries have in common."""

from pairsmith.schemas import RATINGS

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
HAS_REQUEST_FIELDS = (
    "(src_en IS NOT NULL AND mt_de IS NOT NULL AND target_err IS NOT NULL)"
)
RATINGS_FROM_SCORES = ", ".join(
    f"scores[{place}] AS {name}" for place, name in enumerate(RATINGS, start=1)
)


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank_sql(text: str) -> str:
    return f"(coalesce({strip_sql(text)}, '') = '')"


BLOCKLIST_IDS = f"(SELECT {strip_sql('raw_line')} AS rid FROM eval_id_lines WHERE NOT {is_blank_sql('raw_line')})"
IS_BLOCKLISTED = f"coalesce(rid IN {BLOCKLIST_IDS}, false)"
BLANK_INJECTIONS = f"(FROM injected_pairs WHERE {is_blank_sql('mt_de_injected')})"

ASSEMBLED_DATASET = """(
    SELECT 'injected' AS origin, row_id, rid, src_en, mt_de_injected AS mt_de, target_err FROM injected_pairs
    UNION ALL SELECT 'clean', row_id, rid, src_en, mt_de, target_err FROM clean_pairs)"""

_RESPONSE_SCHEMA = (
    '{"output_text": "VARCHAR",'
    ' "output": [{"type": "VARCHAR", "role": "VARCHAR", "content": [{"text": "VARCHAR"}]}]}'
)


def _content_texts_sql(condition: str) -> str:
    contents = f"flatten([coalesce(item.content, []) FOR item IN coalesce(body.output, []) IF {condition}])"
    return f"[part.text FOR part IN {contents} IF part.text <> '']"


_MESSAGE_TEXTS = _content_texts_sql("item.type = 'message'")
_ASSISTANT_TEXTS = _content_texts_sql(
    "item.type = 'message' AND item.role = 'assistant'"
)

# Each call once, with its response read as `texts`, as one `reply`, and as `scores` with their `verdict`.
PARSED_CALLS = f"""(
    WITH parsed AS (
        SELECT *, CASE WHEN outcome = 'ok' AND try(json_type(response)) = 'OBJECT'
                       THEN try(from_json(response, '{_RESPONSE_SCHEMA}')) END AS body
        FROM (SELECT DISTINCT * FROM model_calls)
    ), read AS (
        SELECT *, [{strip_sql("text")} FOR text IN {_ASSISTANT_TEXTS}] AS texts,
               CASE WHEN body IS NULL THEN 'invalid' WHEN body.output_text <> '' THEN 'output_text'
                    WHEN body.output[1].content[1].text IS NOT NULL THEN 'first_content'
                    ELSE 'messages' END AS taken_from,
               coalesce(nullif(body.output_text, ''), body.output[1].content[1].text,
                        array_to_string({_MESSAGE_TEXTS}, chr(10)), '') AS padded
        FROM parsed
    ), replies AS (
        SELECT *, {strip_sql("padded")} AS reply FROM read
    ), split AS (
        SELECT *, [{strip_sql("piece")} FOR piece IN
                   CASE WHEN contains(reply, chr(9)) THEN string_split(reply, chr(9))
                        WHEN contains(reply, ',') THEN string_split(reply, ',')
                        ELSE regexp_split_to_array(reply, '{WHITESPACE_PATTERN}+') END] AS tokens
        FROM replies
    ), judged AS (
        SELECT *, CASE WHEN reply = '' THEN 'empty' WHEN len(tokens) <> 5 THEN 'wrong_count'
                       WHEN len([t FOR t IN tokens IF t SIMILAR TO '[+-]?[0-9]+']) < 5 THEN 'not_integer'
                       WHEN len([t FOR t IN tokens IF try_cast(t AS INT) BETWEEN 1 AND 5]) < 5
                            THEN 'out_of_range'
                       ELSE 'ok' END AS verdict
        FROM split
    )
    SELECT *, CASE WHEN verdict = 'ok' THEN try_cast(tokens AS INT[]) END AS scores FROM judged)"""


def first_final_calls_sql(task: str, max_attempts: int = 6) -> str:
    """The deciding call of each `row_id` for the task; for repairs, that of the first pass."""
    return f"""(
        FROM {PARSED_CALLS}
        WHERE task = '{task}' AND (task <> 'reinject' OR pass_no = 1)
          AND attempt BETWEEN 1 AND {max_attempts} AND outcome IN ('ok', 'bad_request')
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY attempt, call_id) = 1)"""


def assign_batches_sql(rows: str) -> str:
    """The rows that can be sent, with `batch_no`, `slot`, and their batch's `first_id` and `batch_size`."""
    return f"""(
        SELECT *, k // 5 AS batch_no, (k % 5)::INT AS slot,
               min(row_id) OVER batch AS first_id, count(*) OVER batch AS batch_size
        FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_id) - 1 AS k
              FROM {rows} WHERE {HAS_REQUEST_FIELDS})
        WINDOW batch AS (PARTITION BY file_id, k // 5))"""


def align_outputs_sql(rows: str, task: str) -> str:
    """Each sent row's new `text`, with the `call_id` and `started_at` of its batch's deciding call."""
    return f"""(
        SELECT b.row_id, d.call_id, d.started_at,
               CASE WHEN len(d.texts) = b.batch_size THEN d.texts[b.slot + 1] ELSE '' END AS text
        FROM {assign_batches_sql(rows)} b LEFT JOIN {first_final_calls_sql(task)} d ON d.row_id = b.first_id)"""
