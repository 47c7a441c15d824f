"""Small, skewed input tables of mostly edge cases, where one hot key holds a third of the rows.

All texts, responses and pages are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from pairsmith.schemas import (
    JUDGED_COLUMNS,
    LABELS,
    PAIR_COLUMNS,
    RATINGS,
    TABLE_SCHEMAS,
)
from tests.helpers import make_call_log_row, reply, write_parquet

NO_BREAK = "\xa0"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
BOM = "\N{BYTE ORDER MARK}"

RIDS = [
    None,
    "",
    " ",
    "7",
    " 7",
    "007",
    "7.0",
    "7.00",
    "00",
    "a",
    "A",
    "nt-1",
    "9" * 40,
    "0" + "9" * 40,
    "8",
]
TEXTS = [
    None,
    "",
    " ",
    f"\t{NO_BREAK}",
    ZERO_WIDTH,
    "null",
    "NA",
    ' "x"\ty\r\nz\\ ',
    "a\N{COMBINING DIAERESIS}",
]
TEXTS += [
    "#1",
    "\N{WRENCH}" * 17,
    "x" * 19,
    "x" * 31,
    "Anna has 3 keys.",
    "Anna hat keine 4 Schlüssel.",
]
EDGE_CASE_LABELS = [
    *LABELS,
    None,
    "",
    "nam",
    " NUM",
    "\N{WRENCH}",
    "\N{FULLWIDTH TILDE}",
]
BLOCKLIST_LINES = [
    "7",
    "7 ",
    f"{WIDE_SPACE}a\t",
    "",
    NO_BREAK,
    "nobody",
    "0.0",
    "000",
    "9" * 40,
    "nt-1",
]

JUDGE_REPLIES = [
    "1\t2\t3\t4\t5",
    " 2, 3 ,+2,03,4\n",
    f"2{NO_BREAK} 3\n2 3 4",
    "1,2,3,4,5,",
    "1\t\t2\t3\t4",
    " ",
]
JUDGE_REPLIES += [
    "1 2 3 4 6",
    "1 2 3 4 -1",
    "1 2 3 4 " + "9" * 30,
    "1 2 3.0 4 5",
    "0" * 30 + "1 2 3 4 5",
]
EDGE_CASE_RESPONSES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>",
    reply("cut off")[:-3],
    reply("a") + "}",
]
EDGE_CASE_RESPONSES += [
    reply("asked", role="user"),
    json.dumps({"output_text": " ", "output": json.loads(reply("hidden"))["output"]}),
    json.dumps(
        {
            "output_text": "",
            "output": [None, {"type": "message", "content": [None, {"text": " b "}]}],
        }
    ),
    json.dumps(
        {
            "output": [
                {"type": "reasoning"},
                {"type": "message", "content": [{"text": "a"}, {"text": "b"}]},
            ]
        }
    ),
    json.dumps({"output": [{"type": "message", "role": "assistant", "content": None}]}),
]

LINK_CSS_CLASS = "gem-c-document-list__item-title"
PAGES = [
    None,
    "",
    "<main><p>a<p> <P>b &amp; <b>c</b></main><p>d",
    '<div class="s-prose"><p>one<p>two <a href="',
]
PAGES += [
    f'<a class="{LINK_CSS_CLASS}" href="/1?a&amp;b"> T </a><a class="{LINK_CSS_CLASS}">none</a><A CLASS="x {LINK_CSS_CLASS}" href=/2></A>'
    f'<a class="{LINK_CSS_CLASS}" href="https://b.example/1">Far</a><!-- <a class="{LINK_CSS_CLASS}" href="/3">x</a> -->',
    '<div class="s-post-summary"></div><div class="s-post-summary"><h3><a>no</a><a href="/1">second</a></h3></div>'
    '<div class="s-post-summary"><a href="/x">x</a><h3><i><a href="/1">Q</a></i></h3></div>'
    '<div class="s-post-summary"><h3><a href="/gone">Gone',
]


def _skewed_choice(rng, hot_value, other_values):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _pairs(rng, row_ids):
    return [
        {
            "row_id": row_id,
            "file_id": _skewed_choice(rng, 1, range(2, 8)),
            "rid": _skewed_choice(rng, "0", RIDS),
            **{name: rng.choice(TEXTS) for name in ("src_en", "mt_de", "bt_en")},
            "mt_de_injected": _skewed_choice(rng, None, TEXTS),
            **{name: rng.choice(EDGE_CASE_LABELS) for name in ("target_err", "label")},
            **_skewed_choice(
                rng,
                {},
                [
                    {
                        name: rng.choice([1, 2, 3, 4, 5] * 4 + [None, 0, 6])
                        for name in RATINGS
                    }
                ],
            ),
        }
        for row_id in rng.sample(row_ids, len(row_ids))
    ]


def _generate_response(rng, task):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_RESPONSES)
    if task == "judge":
        return reply(rng.choice(JUDGE_REPLIES))
    n_texts = rng.choice([5, 5, 5, 5, 1, 2, 3, 4, 6]) if task.endswith("inject") else 1
    return reply(
        *(
            rng.choice([" ", f" new {rng.random()}{NO_BREAK}", "two\nlines"])
            for _ in range(n_texts)
        ),
        "",
    )


def _calls(rng, row_ids):
    # The first timestamp falls in New York's DST gap; calls from the second straddle the run cutoff time.
    start_times = [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 11, 23, 59, 58)]
    calls = []
    for call_id in rng.sample(range(10**6), 3000):
        task = rng.choice(
            ["inject", "reinject", "reinject", "backtranslate", "judge", "Judge"]
        )
        row_id = rng.choice(row_ids)
        overrides = {
            "request_key": _skewed_choice(rng, "hot", [f"{task}-{row_id}"]),
            "pass_no": rng.choice([1, 1, 2, 3]),
            "file_id": _skewed_choice(rng, 1, range(2, 5)),
            "n_rows": rng.randint(1, 5),
            "attempt": rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 7]),
            "started_at": rng.choice(start_times)
            + timedelta(seconds=rng.randint(0, 4), microseconds=rng.randint(0, 1)),
            "latency_ms": rng.choice([None, 0, 1000, 2**31 - 1]),
            "outcome": rng.choice(["ok"] * 7 + ["bad_request", "timeout", "OK", None]),
            "input_tokens": rng.choice([None, 5, 2**31 - 1]),
            "output_tokens": rng.choice([None, 19, 20, 200, 220]),
        }
        calls.append(
            make_call_log_row(
                call_id, task, row_id, _generate_response(rng, task), **overrides
            )
        )
    return calls + rng.choices(calls, k=300)


def _generate_crawl_tables(rng):
    hosts = ["https://a.example", "https://b.example"]
    sources = ["notices", "forum"] * 3 + ["Forum", None]
    templates = [f"{host}/{{page}}" for host in hosts] + [
        "https://a.example/2",
        "{page}{page}",
        None,
    ]
    sections = [
        (
            i,
            rng.choice(sources),
            rng.choice([*hosts, "", None]),
            rng.choice(templates),
            rng.choice([None, -1, 3, 9]),
        )
        for i in range(80)
    ]
    urls = [f"{host}/{page}" for host in hosts for page in range(1, 9)] + [
        "https://a.example",
        "plain",
    ]
    fetches = [
        (
            fetch_id,
            _skewed_choice(rng, urls[0], urls),
            rng.choice(sources),
            datetime(2025, 3, 9, rng.randint(1, 3)),
            rng.choice([200, 200, 399, 400, None]),
            rng.choice(PAGES),
        )
        for fetch_id in rng.sample(range(1000), 90)
    ]
    return sections, fetches


def _files(rng):
    values = [
        "",
        " ",
        "007",
        "NA",
        '""',
        '"a\t""b""\r\nc"',
        'x"y',
        "\\",
        '"a"b',
        "a\rb",
        "NOT",
    ]
    scores = ["2", "5", " 3.0 "] * 8 + ["", "6", "2.5", "03", " "]
    headers = {
        "final": PAIR_COLUMNS,
        "judged": JUDGED_COLUMNS,
        "corpus": ("source", "title"),
        "judge_input": "abc",
    }
    files = [(stage, text) for stage in headers for text in (None, "", "\n\r\n", BOM)]
    for stage in list(headers) * 12:
        columns = [
            *headers[stage],
            *rng.choice([[], [], ["extra"], [headers[stage][0]]]),
        ]
        columns = rng.sample(columns, len(columns) - (rng.random() < 0.1))
        lines = [] if stage == "judge_input" else ["\t".join(columns)]
        for _ in range(rng.randint(0, 6)):
            record = [
                rng.choice(scores if name in RATINGS else values)
                for name in [*columns, "surplus"]
            ]
            lines.append(
                "\t".join(
                    record[
                        : rng.choice([len(columns)] * 20 + [0, 1, 2, 2, len(record)])
                    ]
                )
            )
        newline = rng.choice(["\n", "\r\n"])
        files.append(
            (
                stage,
                rng.choice(["", BOM, "\n"])
                + newline.join(lines)
                + rng.choice(["", newline] * 4 + ['\n"']),
            )
        )
    return [
        (tsv_id, f"{stage}.tsv", stage, text)
        for tsv_id, (stage, text) in enumerate(files)
    ]


def _write_tables(output_dir, rows_by_table):
    for name in TABLE_SCHEMAS:
        write_parquet(f"{output_dir}/{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=11):
    rng = random.Random(seed)
    row_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-9000, 30000), 150)]
    tables = {
        name: _pairs(rng, row_ids) for name in TABLE_SCHEMAS if name.endswith("_pairs")
    }
    tables["eval_id_lines"] = [(line,) for line in BLOCKLIST_LINES * 2]
    tables["model_calls"] = _calls(rng, row_ids)
    tables["prompt_texts"] = [
        ("judge", "Rate {it}.\n100%"),
        ("backtranslate", ""),
        ("other", "unused"),
    ]
    tables["crawl_sections"], tables["crawl_pages"] = _generate_crawl_tables(rng)
    tables["tsv_files"] = _files(rng)
    return _write_tables(output_dir, tables)


def write_empty_tables(output_dir):
    return _write_tables(output_dir, {})
