"""Label and rating vocabularies, file columns for each stage, and input table schemas."""

# Error types: name, number, sentiment or negation, safety, toxicity. NOT is an unmodified translation.
ERROR_LABELS = ("NAM", "NUM", "SEN", "SAF", "TOX")
CLEAN_LABEL = "NOT"
LABELS = (*ERROR_LABELS, CLEAN_LABEL)

# The judge's rating dimensions, in reply order, and the valid scores.
RATINGS = (
    "error_obviousness",
    "error_severity",
    "localization_complexity",
    "contextual_dependency",
    "adequacy_deviation",
)
SCORES = (1, 2, 3, 4, 5)

# The columns of each kind of dataset file, in file order.
CORPUS_COLUMNS = ("source", "title", "text", "url")
PAIR_COLUMNS = ("rid", "src_en", "mt_de", "target_err")
INJECTED_COLUMNS = (*PAIR_COLUMNS, "mt_de_injected")
JUDGE_INPUT_COLUMNS = ("src_en", "mt_de", "label")
JUDGED_COLUMNS = ("src_en", "mt_de", "bt_en", "label", *RATINGS)

# `row_id` is assigned at load time: it is unique and increases in file order. `rid` is the source data's ID,
# which may be missing or duplicated and is always treated as a string.
# A stage that reorders rows records the new order in `row_order`, an array used as the sort key.
ROW_ORDER_COLUMN = "row_order"
# The target part file number, set on rows whose output position is known from their input.
OUTPUT_PARTITION_COLUMN = "output_part"
ROW_IDENTITY_COLUMNS = (
    "row_id",
    "file_id",
    "origin",
    "origin_row_id",
    ROW_ORDER_COLUMN,
)
_ROW_ID_FIELDS = "row_id bigint, file_id bigint"
_PAIR_SCHEMA = (
    f"{_ROW_ID_FIELDS}, rid string, src_en string, mt_de string, target_err string"
)

RATING_FIELDS = ", ".join(f"{rating} int" for rating in RATINGS)

TABLE_SCHEMAS = {
    "error_pairs": _PAIR_SCHEMA,
    "injected_pairs": f"{_PAIR_SCHEMA}, mt_de_injected string",
    "clean_pairs": _PAIR_SCHEMA,
    "labelled_pairs": _PAIR_SCHEMA,
    "judge_pairs": f"{_ROW_ID_FIELDS}, src_en string, mt_de string, label string",
    "rated_pairs": f"{_ROW_ID_FIELDS}, src_en string, mt_de string, bt_en string, label string, {RATING_FIELDS}",
    "eval_id_lines": "raw_line string",
    "model_calls": (
        "call_id bigint, request_key string, task string, pass_no int, file_id bigint, row_id bigint, "
        "n_rows int, attempt int, started_at timestamp_ntz, logged_at timestamp_ntz, latency_ms int, "
        "outcome string, input_tokens int, output_tokens int, response string"
    ),
    "prompt_texts": "task string, instruction string",
    "crawl_sections": "section_id bigint, source string, base_url string, url_template string, n_pages int",
    "crawl_pages": (
        "fetch_id bigint, url string, source string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "tsv_files": "tsv_id bigint, file_path string, stage string, file_text string",
}
