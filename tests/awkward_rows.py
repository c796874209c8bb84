"""Edge-case rows for job tests. All data is synthetic, including the addresses and the malformed text."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LEAST, GREATEST = -(2**63), 2**63 - 1
SECONDS_PER_WEEK = 604800
NAN = float("nan")

_NAMES = [
    "",
    " ",
    "null",
    "\\N",
    '""',
    '"',
    "a;b",
    "back\\",
    'say \\"hi"',
    " two\n lines\t",
    "#tag",
    "é 𠮷𠮷𠮷𠮷𠮷𠮷𠮷",
]
_CITIES = ["", " ", "007", "a/b=c%", "[A]*", "～", "𠮷", 'say "hi", go', "Back\\"]


def _make_balance_row(key, money, timestamp, codes=None, kind=None, tags=None) -> tuple:
    return key, money, timestamp, codes, kind, tags


def _make_profile_rows() -> list[tuple]:
    columns = {
        "email": ["", "  ", " Ünï@Example.INVALID ", "a@b.invalid\n", "A@B.InValid"],
        "homepage": [
            "HTTPS://Shop.Example:08080?ref=%E2%82%AC+1&ref=2#x",
            "http://a.example/p%20q?xref=1&Ref=2",
            "http://a.example#?ref=1",
            "http://a.example/?a=b=ref=1&ref=x=y?z",
            "http://a.example/\n",
            "http://a.example/ ",
            "http://a.example/%G0",
            "http:///nohost",
            "http://a.example:port/",
            "mailto:a@b.example",
        ],
        "born": [
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2023-02-29",
            "2024-02-29",
            "2024-1-01",
            "2024-01-01\n",
            "٢٠٢٤-01-01",
        ],
        "height": [
            "2147483647",
            "2147483648",
            "-2147483648",
            "+0",
            "1e2",
            "\t170",
            "１７０",
            "+",
            "0" * 30 + "7",
        ],
        "joined_at": [
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(2024, 3, 31, 0, 59, 59, 999999),
            datetime(2024, 3, 31, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(2023, 1, 1),
            datetime(2024, 12, 30, 23),
            datetime(2024, 1, 31),
        ],
        "tz_name": [
            "UTC",
            *["Europe/Amsterdam"] * 2,
            "America/St_Johns",
            "europe/lisbon",
            " UTC",
            "Europe",
        ],
        "verified": [True, False, None, None, True],
        "flags": [-1, -(2**31), 2**31 - 1, 0],
        "deposit": [
            Decimal(text)
            for text in (
                "-0.50",
                "0.50",
                "-1.50",
                "2.50",
                "0.00",
                "100.00",
                "9999999999.99",
            )
        ],
        "lat": [-52.0, 52.0, 90.0, NAN, -0.5, float("inf"), 90.0001],
        "lon": [-175.0, 5.0, 180.0, 5.0, -0.5, 5.0, 5.0],
        "settings": [
            "",
            ";",
            "=x;;lang",
            "lang=;a=b=c;A",
            "unit=mi;unit;unit=m;𠮷=1;～=2",
        ],
        "prefs": [
            ' {"theme":"\\u00e9\\n","radius":-0,"alerts":{"email":false},"topics":[null,[1]]} ',
            '{"theme":["dark"],"radius":7.0,"alerts":[{"email":true}],"topics":"[1]"}',
            '{"radius":9223372036854775808,"alerts":{"Email":true},"topics":{}}',
            '{"radius":1e2,"alerts":{"email":1}}',
            "{'theme':'dark'}",
            '{"radius":NaN}',
            '[{"theme":"dark"}]',
            '"{}"',
            "{}",
        ],
        "card": [
            '<?xml version="1.0" encoding="UTF-8"?>'
            '<card kind=""><street>\n a &lt;<!-- no --><![CDATA[b]]> </street></card>',
            '<card Kind="x"><Street>a</Street><street> </street><street>b</street><wing><room/></wing><room/></card>',
            "<card/>tail",
            "<card/><card/>",
            "<card><room></card>",
            '<card kind="a" kind="b"/>',
            "<card>&nbsp;</card>",
        ],
    }
    return [
        (
            900 + n,
            *(values[n] if n < len(values) else None for values in columns.values()),
        )
        for n in range(11)
    ]


def _job(input_paths, output_path, **overrides) -> dict:
    inputs = [{"alias": f"in{n}", "path": path} for n, path in enumerate(input_paths)]
    return {
        "input": inputs,
        "output": {"path": output_path},
        "transformations": [],
        **overrides,
    }


def _make_job_spec_rows() -> list[tuple]:
    valid_job = _job(["odd/source"], "odd/a")
    documents = [
        valid_job,
        [7, _job(["odd/a//", "odd/a/*/x*"], "odd/b/"), None, [valid_job], {}],
        _job([["odd/b", "odd/source", "*.csv", "/"]], "odd/c"),
        _job(["odd/c", "odd/e"], "odd/d"),
        _job(["odd/d"], "odd/e"),
        _job(["odd/e"], None),
        _job(["odd/c"], ["odd/listed"]),
        _job([["x", "odd/self/"]], "odd/self"),
        _job([[]], "odd/f"),
        _job([5], "5"),
        _job([], "odd/b"),
        {**valid_job, "input": {"alias": 1, "path": "odd/source"}},
        {**valid_job, "input": [valid_job["input"][0], valid_job["input"][0]]},
        {**valid_job, "input": [valid_job["input"][0], "odd/text"]},
        {**valid_job, "input": json.dumps(valid_job["input"])},
        {**valid_job, "transformations": {}},
        {**valid_job, "transformations": [None]},
        {
            **valid_job,
            "transformations": [
                {"col": None, "value": None, "join": "left"},
                {"drop": None},
            ],
        },
        {**valid_job, "transformations": [{"join": "left", "drop": "x"}]},
        {**valid_job, "transformations": [{"join": "left", "other": "IN0", "on": "x"}]},
        {**valid_job, "transformations": [{"join": "left", "other": None, "on": "x"}]},
        {
            "Input": valid_job["input"],
            "output": valid_job["output"],
            "transformations": [],
        },
        [_job(["odd/g"], "odd/g"), {**valid_job, "output": {}}],
        "text",
        None,
    ]
    text = json.dumps(valid_job)
    malformed_json = [
        "",
        f"{text} // note",
        f"{text}]",
        f"{text},{text}",
        text.replace('"', "'"),
        f"[{text},]",
    ]
    parser_edge_cases = [
        '{"output": {"path": "odd/replaced"}, "options": {"sep": ",", "sep": ";"}, '
        + text[1:],
        f'{{"serial": {"9" * 1001}, "nested": {"[" * 1001}{"]" * 1001}, {text[1:]}',
    ]
    bodies = [*map(json.dumps, documents), *malformed_json, *parser_edge_cases]
    return [(f"odd/{n}.json", body) for n, body in enumerate(bodies)]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    day = date(2025, 1, 1)
    friend_lines = [
        '{"id":900,"firstname":"","lastname":"\\ud842\\udfb7","age":"","empty":{},"long":1,"_corrupt_record":1}',
        '{"id":9223372036854775807,"FirstName":"x","long":99999999999999999999,"almost":100000000000000000000.0}',
        '{"id":9223372036854775808}',
        '{"id":900.0}',
        '{"id":""}',
        '{"id":0900}',
        "{'id':900}",
        '{"id":900,"score":NaN}',
        " {} ",
        "null",
        "900",
        "\t ",
        "\u2003\u00a0",
        f'{{"id":901,"serial":{"9" * 1001}}}',
        f'{{"id":{"9" * 1001}}}',
    ]
    house_lines = [
        "900,a\\",
        '"900",""',
        "+0900, x ",
        "٩٠٠,a",
        "900 ,a",
        "#900,a",
        '"",""',
        "-9223372036854775809,a",
        "\t",
    ]
    return {
        "friends": [
            *((900, name, name) for name in _NAMES),
            *[(None, None, None)] * 2,
            *((key, None, None) for key in (0, 18, -18, 901, 902, LEAST, GREATEST)),
        ],
        "houses": [
            *((key, city) for key in (900, 902) for city in _CITIES),
            *[(901, "Copyville")] * 150,
            *(
                (key, city)
                for key in (901, None, GREATEST, GREATEST - 1)
                for city in ("Raskumeer", None)
            ),
        ],
        "prior_houses": [
            *[(901, "Copyville")] * 20,
            *[(None, None)] * 40,
            (900, "Gone"),
            (900, ""),
        ],
        "balances": [
            *[_make_balance_row(900, "$5", 1700000000)] * 200,
            *(
                _make_balance_row(
                    900, f"${n}", 1700000000 + n * SECONDS_PER_WEEK // 4 + n % 3 - 1
                )
                for n in range(-30, 60)
            ),
            *(
                _make_balance_row(901, "$7", timestamp)
                for timestamp in (
                    LEAST,
                    LEAST + 1,
                    -1,
                    0,
                    1,
                    253402300799,
                    253402300800,
                    GREATEST,
                )
            ),
            *(
                _make_balance_row(902, money, None)
                for money in (
                    "-$0",
                    "$1\n",
                    "$1.00",
                    "$999.999.999",
                    "$1.000.000.000",
                    "$١",
                )
            ),
            *[_make_balance_row(None, None, None)] * 40,
            _make_balance_row(903, "", 5, (None, None, None), (None,), []),
            _make_balance_row(
                904,
                "a\r\nb",
                5,
                ("007", "", "x"),
                ((None,),),
                [None, " RENT ", "rent", "", "𠮷", "～", None],
            ),
        ],
        "friend_updates": [
            *(
                (
                    900,
                    "x",
                    [None, "a", "a", "", "a", "b", "b"][n % 7],
                    1000 + n // 2,
                    4 - n % 4,
                )
                for n in range(300)
            ),
            (901, None, None, None, 2),
            (905, "b", None, 5, 1),
            (905, "a", None, 5, 3),
        ],
        "friend_lines": [(day, line) for line in friend_lines],
        "house_lines": [(day, line) for line in house_lines],
        "profiles": _make_profile_rows(),
        "job_specs": _make_job_spec_rows(),
        "id_ranges": [
            (-n, first, last, None)
            for n, (first, last) in enumerate(
                [
                    (900, 900),
                    (900, 900),
                    (902, 901),
                    (None, 950),
                    (901, None),
                    (LEAST, 3),
                    (904, GREATEST),
                ],
                1,
            )
        ],
        "cities": [("Copyville", None, None), ("COPYVILLE", "Shouting", 1)],
        "money_bands": [("anything", None, None)],
        "orders": [
            *(
                (-n, 1, "O", price, None, "x")
                for n, price in enumerate((NAN, float("inf"), -float("inf"), None), 1)
            ),
            (-9, None, "O", 1.0, datetime(1995, 1, 1), "x"),
        ],
        "customer": [],
        "nation": [],
        "region": [],
    }


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for name, rows in make_edge_case_rows().items():
        base_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_arrays = [
            pa.array([row[n] for row in rows], field.type)
            for n, field in enumerate(base_table.schema)
        ]
        pq.write_table(
            pa.concat_tables(
                [base_table, pa.table(edge_case_arrays, schema=base_table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
