"""Small edge-case input tables with nulls, ties, duplicates and corrupt files.

All data is synthetic, including the corrupt responses and files.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from shelfcast.schemas import EPISODE_SCHEMA, SHOW
from tests.support.workbooks import (
    HEADER,
    make_formula_cell,
    inline,
    rich,
    make_workbook,
    zip_parts,
)

PHRASE = "Casa Verdúmia"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MAX_BIGINT = 2**63 - 1

LABELS = [
    None,
    "",
    " ",
    "Flor",
    "flor",
    " Flor ",
    "Flora",
    "É",
    "E\N{COMBINING ACUTE ACCENT}",
    "1_0%",
    "ｚ",
    "🌿a",
]
TEXTS = [
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    '\\"',
    "#1",
    "ção 🌿",
    "null",
]
NAMES = [
    None,
    "",
    PHRASE,
    f"Flora e {PHRASE}!",
    f"{PHRASE}s, 1_0%",
    PHRASE.upper(),
    unicodedata.normalize("NFD", PHRASE),
    "casa\N{NO-BREAK SPACE}\t verdumia",
    "🌿a Flor É",
    "110% flo",
]
TIMESTAMPS = [
    datetime(2018, 11, 4, 0, 30),
    datetime(2019, 6, 30, 23, 59, 59),
    datetime(2019, 7, 1),
    datetime(2019, 11, 30, 23),
    datetime(2019, 12, 1),
    datetime(2020, 2, 1),
]
INVALID_RESPONSES = [
    "",
    "null",
    "<html>busy</html>",
    '{"error": {"status": 429}}',
    '{"error": {"status": "401"}}',
    '{"error": "gone"}',
    '{"error": {"status": 500}, "cut',
    '{"items": {}, "shows": {"items": "none"}, "next": "x", "total": 3}',
    '{"items": [], "shows": {"items": []}} and more',
    '{"items": [], "shows": {"items": []}, "total": 1',
    '[{"items": [], "shows": {"items": []}}]',
    "{'items': [], 'shows': {'items': []}}",
    '{"Items": [], "shows": []}',
]


def make_edge_case_tables(seed):
    """Generate all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    sales = sales_fact(rng)
    return {
        "expected_files": expected_files(rng),
        "workbook_files": uploads(rng, workbooks(rng)),
        "sales_csv_files": uploads(rng, make_sales_csv_bodies(rng)),
        "sales_fact": sales,
        "stored_brand_month": stored_brand_month(rng, sales),
        "search_replies": search_replies(rng),
        "episode_pages": episode_pages(rng),
        "catalog_csv_files": catalog_csv_files(rng),
        "episode_loads": episode_loads(rng),
        "stored_phrase_episodes": [
            (key, PHRASE, *episode(rng)[2:])
            for key in [None, None, "e1", "e1", "e5", "e8", "x"]
        ],
    }


def sales_fact(rng):
    dates = [
        None,
        date(217, 5, 5),
        date(2017, 1, 1),
        date(2017, 12, 31),
        date(2018, 1, 15),
        date(2018, 11, 4),
    ]
    dates += [
        date(2018, 12, 1),
        date(2019, 6, 23),
        date(2019, 6, 24),
        date(2019, 12, 31),
        date(2029, 1, 1),
    ]
    brand_ids = [None, -2, 0, 1, 2, 11, 17_000_000_000_000]
    rows = []
    for load_id in range(30):
        for _ in range(rng.randint(1, 16)):
            line_id = rng.choice([None, -1, 0, 1, 11, 999_999])
            sale = (
                rng.choice(brand_ids),
                rng.choice(LABELS),
                line_id,
                rng.choice(LABELS[:5]),
                rng.choice(dates),
            )
            quantity = rng.choice([None, -9, 0, 1, 1, 2, 5])
            rows += [
                (
                    load_id,
                    f"file {rng.randrange(12)}",
                    rng.choice(TIMESTAMPS),
                    *sale,
                    quantity,
                )
            ] * rng.choice([1, 1, 2])
    for load_id, source_load_id in enumerate([3, 3, 4, 5], 30):
        rows += [
            (load_id, row[1], rng.choice(TIMESTAMPS), *row[3:])
            for row in rows
            if row[0] == source_load_id
        ]
    # Near-duplicate loads that differ only in which column is null or in how often each row occurs.
    near_duplicates = [
        [(None, 5)],
        [(5, None)],
        [(5, 5), (5, 5), (6, 6)],
        [(5, 5), (6, 6), (6, 6)],
    ]
    for load_id, pairs in enumerate(near_duplicates, 40):
        rows += [
            (load_id, "near", TIMESTAMPS[0], brand_id, None, line_id, None, None, None)
            for brand_id, line_id in pairs
        ]
    for offset in rng.sample(range(70), 50):
        sale_date = date(2016, 2, 1) + timedelta(offset)
        quantity = rng.choice([1, 2, 2, 3, 10, 11, 13])
        rows.append(
            (50, "daily", TIMESTAMPS[0], 7, "Sete", 1, "Um", sale_date, quantity)
        )
    linked_brand_ids = rng.sample(range(100, 112), 12)
    for position, brand_id in enumerate(linked_brand_ids):
        rows += [
            (
                51,
                "chain",
                TIMESTAMPS[4],
                brand_id,
                f"link {position + n} ",
                2,
                "Dois",
                dates[7],
                n or None,
            )
            for n in (0, 1)
        ]
    rng.shuffle(rows)
    return rows


def stored_brand_month(rng, sales):
    rows = [(None,) * 6, (None,) * 6, (5012001, 5, "Gone", 1, 2001, 4)]
    for _, _, _, brand_id, label, _, _, day, quantity in rng.sample(sales, 80):
        if day and brand_id is not None and abs(brand_id) < 1000:
            rows.append(
                (
                    int(f"{brand_id}{day.month:02d}{day.year:04d}"),
                    brand_id,
                    label,
                    day.month,
                    day.year,
                    quantity,
                )
            )
    return rows


def expected_files(rng):
    return [
        (delivery_id, name, f"in/{rng.randrange(18)} é.xlsx")
        for delivery_id in range(12)
        for name in "abc"[: 1 + delivery_id % 3]
    ]


def uploads(rng, contents):
    file_ids = rng.sample(range(-5, 500), len(contents))
    return [
        (file_id, f"in/{rng.randrange(2, 22)} é.xlsx", rng.choice(TIMESTAMPS[3:]), c)
        for file_id, c in zip(file_ids, contents)
    ]


def make_sales_grid(rng, valid_values, invalid_values):
    """Generate a header and data rows, sometimes with shuffled columns, an invalid header or invalid cells."""
    header = rng.sample([*HEADER, "OBS"], 7) if rng.random() < 0.5 else list(HEADER)
    dtypes = [
        "date" if name == "DATA_VENDA" else "integer" if "_" in name else "text"
        for name in header
    ]
    error_rate = rng.choice([0, 0, 0.15])
    rows = [
        [
            rng.choice(
                (invalid_values if rng.random() < error_rate else valid_values)[dtype]
            )
            for dtype in dtypes
        ]
        for _ in range(rng.randrange(6))
    ]
    rows.insert(rng.randint(0, len(rows)), rng.choice([[], [""] * len(header)]))
    if rng.random() < 0.15:
        header[rng.randrange(6)] = rng.choice(["marca", "LINHA", " ID_MARCA", ""])
    return [header, *rows]


def workbooks(rng):
    texts = [None, "", 7, 1.5, *TEXTS, *map(inline, TEXTS[:4]), *map(rich, TEXTS[:4])]
    valid_values = {
        "integer": [
            None,
            0,
            1,
            11,
            -2,
            5.0,
            "7",
            "007",
            "3.0",
            make_formula_cell(2),
            inline("1"),
        ],
        "date": [
            None,
            42737,
            43100.75,
            make_formula_cell(43000),
            "2018-02-28",
            "2019-12-31 23:59:59",
        ],
        "text": texts,
    }
    invalid_values = {
        "integer": [2.5, " 5", "+5", "5\n", "five", "٥", MAX_BIGINT + 1, 1e30],
        "date": [
            "42737",
            "2019-02-30",
            "2019-1-5",
            "0000-01-01",
            "2019-01-01 24:00:00",
            -1,
            10**12,
        ],
        "text": texts,
    }
    random_workbooks = [
        make_workbook(
            make_sales_grid(rng, valid_values, invalid_values),
            rng.random() < 0.3,
            rng.random() < 0.8,
        )
        for _ in range(30)
    ]
    first_row = [1, "a", 2, "b", 42737, 3]
    second_row = [1, None, 2, "b", 42738, None]
    duplicate_cases = [
        make_workbook([HEADER, first_row, second_row]),
        make_workbook([HEADER, first_row, second_row]),
        make_workbook(
            [
                HEADER[::-1],
                second_row[::-1],
                ["3.0", "2017-01-02", rich("b"), 2, inline("a"), 1],
            ]
        ),
        make_workbook([HEADER, first_row, second_row, second_row]),
    ]
    corrupt_files = [
        b"",
        b"ID_MARCA,MARCA\n",
        random_workbooks[0][:200],
        zip_parts({"notes.txt": "no workbook"}),
    ]
    return [
        *random_workbooks,
        *duplicate_cases,
        *corrupt_files,
        make_workbook([]),
        make_workbook([HEADER]),
        make_workbook([[], HEADER]),
        make_workbook([["only"], [1, 2]]),
    ]


def make_csv_text(rng, rows):
    def format_field(text):
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line_sep = rng.choice(["\n", "\r\n"])
    suffix = rng.choice(
        [line_sep] * 8 + ["", "", f"{line_sep}1,2", f'{line_sep}1,"open{line_sep}']
    )
    return (
        rng.choice(["", "", BYTE_ORDER_MARK])
        + line_sep.join(",".join(map(format_field, row)) for row in rows)
        + suffix
    )


def make_sales_csv_bodies(rng):
    valid_values = {
        "integer": ["", "1", "-2", "11", "007", "5.0", str(MAX_BIGINT)],
        "date": ["", "2017-01-02", "2020-02-29", "2019-12-31 23:59:59"],
        "text": ["", "12", *TEXTS],
    }
    invalid_values = {
        "integer": ["2.5", " 5", "5.", "1e3", str(MAX_BIGINT + 1)],
        "date": ["2019-02-29", "2019-01", "42737"],
        "text": [""],
    }
    bodies = [
        make_csv_text(rng, make_sales_grid(rng, valid_values, invalid_values))
        for _ in range(40)
    ]
    return [
        *bodies,
        bodies[0],
        "",
        "\n\n",
        BYTE_ORDER_MARK,
        ",".join(HEADER),
        ",".join(HEADER) + '\n1,5" pipe,2,a\rb,,3',
    ]


def catalog_csv_files(rng):
    valid_values = {
        "string": ["", *TEXTS],
        "bigint": ["", "14", "1500.0", "-1"],
        "date": ["", "2019", "2019-07", "2019-07-31"],
        "boolean": ["", "True", "FALSE", "true"],
    }
    invalid_values = {
        "string": [""],
        "bigint": ["1.5", "x"],
        "date": ["2019-13", "19", "2019-07-01 00:00:00"],
        "boolean": ["yes", "1"],
    }
    files = []
    for file_id in range(70):
        kind = rng.choice(["shows", "episodes"])
        schema, error_rate = SHOW if kind == "shows" else EPISODE_SCHEMA, rng.choice(
            [0, 0, 0.2]
        )
        rows = [
            [
                rng.choice(
                    (invalid_values if rng.random() < error_rate else valid_values)[
                        sql_type
                    ]
                )
                for sql_type in schema.values()
            ]
            for _ in range(rng.randrange(4))
        ]
        body = rng.choice(
            [make_csv_text(rng, [["any", "head\ner"], *rows])] * 12
            + ["", '"open header\n']
        )
        files.append(
            (
                file_id,
                f"path {rng.randrange(12)}",
                rng.choice(TIMESTAMPS[2:]),
                rng.choice([kind] * 9 + ["Shows"]),
                body,
            )
        )
    return files


def make_json_items(rng, schema):
    valid_values = {
        "string": [None, "", *TEXTS],
        "bigint": [None, 0, 2, 3, 5, -1, MAX_BIGINT],
        "date": [None, "", "2019", "2019-07", "2019-07-31"],
        "boolean": [None, "", True, False],
    }
    invalid_values = {
        "string": [5, True, [], {}],
        "bigint": [1.5, 3.0, "3", True, MAX_BIGINT + 1, 1e30],
        "date": ["2019-02-30", "0000", "2019-7", 2019],
        "boolean": ["true", 1],
    }
    field_overrides = {
        "id": [None, "", *(f"show {n}" for n in range(9))],
        "name": NAMES,
    }
    extra_fields = [
        {},
        {"ID": 1},
        {"a": {"b": {"c": None, "d": {}}, "": 1.5}},
        {"a.b": {"c": [1, "x"]}, "é `": False},
    ]
    items = []
    for _ in range(rng.randrange(6)):
        item = {
            name: rng.choice(
                invalid_values[sql_type]
                if rng.random() < 0.04
                else field_overrides.get(name, valid_values[sql_type])
            )
            for name, sql_type in schema.items()
            if rng.random() < 0.93
        }
        items.append(
            item | rng.choice(extra_fields)
            if rng.random() < 0.9
            else rng.choice([None, 5, "x", [item], {}])
        )
    return items


def make_json_body(rng, payload):
    if rng.random() < 0.15:
        return rng.choice(INVALID_RESPONSES)
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def search_replies(rng):
    def make_search_results():
        total = rng.choice([None, 0, 3, 99, "9", 4.0])
        return {
            "items": make_json_items(rng, SHOW),
            "next": rng.choice([None, "", "more", 1]),
            "total": total,
        }

    bodies = [
        make_json_body(rng, {"shows": make_search_results()}) for _ in range(40)
    ] + INVALID_RESPONSES
    return [
        (n, rng.choice(["a", "A", "a ", "b", "c", ""]), rng.choice(TIMESTAMPS), body)
        for n, body in enumerate(bodies)
    ]


def episode_pages(rng):
    pages = []
    for crawl_index in range(40):
        num_pages = 21 if crawl_index == 0 else rng.randint(1, 4)
        urls = [
            "u?offset=0",
            *(f"u?offset={n}1" for n in rng.sample(range(99), num_pages - 1)),
        ]
        next_urls = [
            *urls[1:],
            rng.choice([None, None, None, "", 7, urls[0], urls[-1], "lost"]),
        ]
        fetches = list(zip(urls, next_urls))
        if crawl_index:
            extra_fetches = [
                ("v?offset=0", urls[-1]),
                ("stray", None),
                ("stray", "lost"),
                (urls[-1], None),
            ]
            fetches = [fetch for fetch in fetches if rng.random() < 0.95] + rng.sample(
                fetches + extra_fetches, rng.randrange(3)
            )
        for url, next_url in fetches:
            payload = {
                "items": make_json_items(rng, EPISODE_SCHEMA),
                "next": next_url,
                "total": rng.choice([None, 2, 5, 8, "5"]),
            }
            body = make_json_body(rng, payload) if crawl_index else json.dumps(payload)
            pages.append(
                (
                    crawl_index // 10,
                    f"show {crawl_index % 10}",
                    url,
                    rng.choice(TIMESTAMPS),
                    body,
                )
            )
    pages += [
        (9, "show 1", f"failed {n % 9}", rng.choice(TIMESTAMPS), body)
        for n, body in enumerate(INVALID_RESPONSES)
    ]
    return [
        (page_id, *page)
        for page_id, page in zip(rng.sample(range(999), len(pages)), pages)
    ]


def episode(rng):
    release_dates = [
        None,
        date(2018, 1, 8),
        date(2018, 1, 9),
        date(2018, 1, 22),
        date(2019, 6, 24),
        date(2019, 7, 1),
    ]
    details = (
        rng.choice(NAMES),
        rng.choice(NAMES + TEXTS),
        rng.choice(release_dates),
        rng.choice([None, 5, 70]),
    )
    metadata = (
        rng.choice([None, "", "pt", "PT"]),
        rng.choice([None, True, False]),
        rng.choice([None, "episode"]),
    )
    return rng.choice([None, "", *(f"e{n}" for n in range(60))]), *details, *metadata


def episode_loads(rng):
    rows = []
    for show_index in range(2, 12):
        episodes = [episode(rng) for _ in range(rng.randint(2, 9))]
        for run_no in sorted(rng.sample([1, 2, 3, 5, 8], rng.randint(1, 5))):
            row_index = rng.randrange(len(episodes))
            field_index = rng.randint(1, 7)
            episodes[row_index] = (
                *episodes[row_index][:field_index],
                episode(rng)[field_index],
                *episodes[row_index][field_index + 1 :],
            )
            snapshot = [item for item in episodes if rng.random() < 0.85]
            snapshot += rng.choice(
                [
                    [],
                    [],
                    snapshot[:1],
                    [(item[0], *episode(rng)[1:]) for item in snapshot[:1]],
                ]
            )
            if rng.random() < 0.1:
                snapshot = [(None, *episode(rng)[1:])]
            loaded_at = rng.choice(TIMESTAMPS)
            rows += [
                (run_no, f"show {show_index}", loaded_at, *item) for item in snapshot
            ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]
