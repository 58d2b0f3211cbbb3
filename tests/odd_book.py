"""Generate a small random dataset from edge-case values to cover combinations of nulls, ties and duplicates.

All names, amounts and corrupt files are synthetic test data.
"""

import json
import random

from tests.tables import (
    ADJUSTMENT_HEADERS,
    LEDGER_HEADERS,
    REGISTER_HEADERS,
    RawCell,
    make_workbook,
    write_dataset,
)

NO_BREAK_SPACE = chr(0xA0)
DATES = [
    None,
    "2021-12-31",
    "2024-12-31",
    "2025-01-01",
    "2025-01-31",
    "2025-03-31",
    "2025-06-24",
    "2025-06-25",
    "2025-06-30",
    "2025-07-02",
]
OWNER_IDS = [None, None, *range(1, 14), 2**53 + 1]
FUND_IDS = [None, 10, 11, 12, 13, 14]
AMOUNTS = [None, 0, 1, "1.0001", 100, 100, -100, 250, "999999999999.9999"]
NAMES = [
    None,
    "",
    " ",
    "nan",
    "Alder Fund I",
    "alder fund i",
    f"Alder Fund I{NO_BREAK_SPACE}",
    "Émile Partners",
    "ÉMILE PARTNERS",
    'Birch, "B" <&>\nLP',
    "Cedar Fund II",
    "Cedar Fund III",
    "Dune Capital",
]
FAMILIES = [
    None,
    "",
    "\t",
    "Ash",
    "ash",
    " Ash",
    "Öst",
    "Zed",
    "ｚed",
    "𝒵ed",
    *[f"Family {n}" for n in range(12)],
]
FLAGS = [
    None,
    "",
    "0",
    "0.0",
    "0.00",
    " No ",
    "f",
    "False",
    f"{NO_BREAK_SPACE}false\n",
    *["True"] * 12,
]
TRANSACTION_TYPES = [
    "Buy",
    "Contribution",
    "Distribution",
    "Sell",
    "Corporate Action",
    "Transfer In",
    "Fee",
]

LEDGER_CHOICES = {
    "txn_id": [None, None, "", "a", "A", " a", *["busy"] * 30, *map(str, range(300))],
    "posted_date": [*DATES, *DATES[1:]],
    "trade_date": DATES,
    "owner_id": [*OWNER_IDS, *[1] * 10, 77],
    "entity_id": [*FUND_IDS, *[10] * 5],
    "type": [
        None,
        "buy",
        "(Cancellation)Buy",
        *TRANSACTION_TYPES * 2,
        *[f"(Cancellation) {name}" for name in TRANSACTION_TYPES],
        *["Buy", "(Cancellation) Buy"] * 4,
    ],
    "value": AMOUNTS,
    "return_of_capital": [None, 0, 5],
}
REGISTER_CHOICES = {
    "owner_id": OWNER_IDS,
    "entity_id": [None, *FUND_IDS],
    "top_owner": FAMILIES,
    "top_owner_id": [*[None] * 40, "", "NONE", "7", " 7", "a-1"],
    "legal_entity": FAMILIES[:7],
    "advisor": [None, "", "Ida", " IDA", "Åke", "åke", "../a/b"],
    "account": [*[None] * 4, "", " nan", "NaN", "None", "A-1", "a-1 ", "B-2", "C-3"],
    "instrument": NAMES,
    "investment": NAMES,
    "transaction_type": [
        None,
        "New Pos",
        "New Pos",
        "New Pos ",
        "new pos",
        "Buy",
        "Buy",
        "Sell",
        "Liquidate",
    ],
    "original_commitment": AMOUNTS,
    "instruction_date": DATES,
    "approval_date": DATES,
    "last_trade_date": DATES,
    "initial_trade_executed": [*FLAGS, *["Y"] * 20],
    "received": [*FLAGS, "false", "FALSE"],
    "fully_funded": [*FLAGS, *["Y"] * 20],
    "completed": FLAGS,
}
HOLDING_CHOICES = {
    "snapshot_date": ["2024-12-31", "2025-03-31", "2025-06-30", "2025-06-30"],
    "owner_id": [*OWNER_IDS, 78],
    "entity_id": FUND_IDS,
    "security_name": NAMES,
    "position_owner": FAMILIES[:7],
    **dict.fromkeys(
        (
            "market_value",
            "inception_unfunded",
            "total_commitments",
            "total_contributions",
            "capital_returned",
        ),
        AMOUNTS,
    ),
}
ADJUSTMENT_CHOICES = {
    "owner_id": OWNER_IDS,
    "entity_id": FUND_IDS,
    "prior_calls": AMOUNTS,
    "prior_returned": AMOUNTS,
}

ID_CELLS = [
    *OWNER_IDS,
    "12.0",
    " 3 ",
    "12.5",
    "TBD",
    "N/A",
    True,
    2**63,
    "9007199254740993.0",
]
AMOUNT_CELLS = [
    *AMOUNTS,
    "1e3",
    "-0.00005",
    ".5",
    "$5,000",
    "1e16",
    RawCell(' t="e"><v>#DIV/0!</v>'),
]
DATE_CELLS = [
    *DATES,
    45838,
    45838.75,
    "6/30/2025",
    " 06/03/2025",
    "2/30/2024",
    1,
    "1899-12-31",
    "2025-6-3",
]
JSON_VALUES = [
    None,
    7,
    7.0,
    12.5,
    "12.0",
    " 3 ",
    "",
    "junk",
    True,
    [1],
    2**53 + 1,
    2**63,
    -0.00005,
    1e15,
    1e30,
]
JSON_KEYS = [
    "direct_owner_id",
    "node_id",
    "cost_basis",
    "value",
    "unfunded_commitment",
    "total_commitments",
    "fund_contributions",
    "fund_distributions",
]


def _random_rows(rng, choices, count):
    rows = [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(count)
    ]
    rows += rng.sample(rows, count // 6)
    rng.shuffle(rows)
    return rows


def _random_sheet(rng, choices, headers, count, without=()):
    def get_cell_choices(header, options):
        if header.endswith("Entity ID"):
            return ID_CELLS
        return (
            DATE_CELLS
            if header.endswith("Date")
            else AMOUNT_CELLS if options is AMOUNTS else options
        )

    columns = [
        (header, get_cell_choices(header, options))
        for header, options in zip(headers, choices.values())
    ]
    columns = [column for column in columns if column[0] not in without]
    columns += [
        rng.choice(columns),
        ("Notes", [None, "remark"]),
        (None, [None, "stray"]),
    ]
    rng.shuffle(columns)
    data_rows = [[rng.choice(options) for _, options in columns] for _ in range(count)]
    return [
        [header for header, _ in columns],
        *data_rows[:2],
        [],
        ["N/A"],
        *data_rows[2:],
    ]


def _random_ledger_exports(rng):
    exports = [
        {
            "Export": _random_sheet(rng, LEDGER_CHOICES, LEDGER_HEADERS, 40),
            "About": [["ID"], [1]],
        }
        for _ in range(4)
    ]
    files = [make_workbook(sheets, i % 2) for i, sheets in enumerate(exports)]
    files += [
        files[0],
        files[1][:-30],
        b"",
        b"",
        b'{"errors": []}',
        make_workbook({"Export": [LEDGER_HEADERS]}),
        make_workbook(
            {
                "Blank": [],
                "Export": _random_sheet(rng, LEDGER_CHOICES, LEDGER_HEADERS, 3),
            }
        ),
        make_workbook(
            {
                "Export": _random_sheet(
                    rng, LEDGER_CHOICES, LEDGER_HEADERS, 3, without=["Value"]
                )
            }
        ),
    ]
    export_dates = [rng.choice(["2025-07-03", "2025-07-10"]) for _ in files]
    return [
        {
            "content": content,
            "export_date": export_date,
            "file_name": f"{export_date.replace('-', '')} feed {i % 5}.xlsx",
        }
        for i, (content, export_date) in enumerate(zip(files, export_dates))
    ]


def _random_register_workbooks(rng):
    optional_headers = [
        "Legal Entity",
        "Advisor",
        "Investment",
        "Received",
        "Top Level Owner ID",
        "Fully Funded?",
    ]
    renamed_headers = [
        header.replace("Last Trade", "First Trade") for header in REGISTER_HEADERS
    ]

    def make_register(
        current_headers=REGISTER_HEADERS,
        historical_headers=REGISTER_HEADERS,
        omit_current=(),
        omit_historical=(),
        omit_transfers=(),
    ):
        return {
            "CA,TI": _random_sheet(
                rng, ADJUSTMENT_CHOICES, ADJUSTMENT_HEADERS, 4, omit_transfers
            ),
            "Historical": _random_sheet(
                rng, REGISTER_CHOICES, historical_headers, 10, omit_historical
            ),
            "Lists": [["Some Date"], ["junk"]],
            "Alternatives": _random_sheet(
                rng, REGISTER_CHOICES, current_headers, 20, omit_current
            ),
        }

    registers = [
        make_register(),
        make_register(
            renamed_headers, renamed_headers, optional_headers, optional_headers
        ),
        make_register(renamed_headers, omit_historical=[*optional_headers, "Account"]),
        make_register() | {"Historical": []},
        make_register(
            omit_current=["Last Trade Date"], omit_historical=["Last Trade Date"]
        ),
        make_register(omit_transfers=["Entity ID"]),
        {name: rows for name, rows in make_register().items() if name != "Historical"},
    ]
    files = [make_workbook(sheets, i % 2) for i, sheets in enumerate(registers)]
    return [{"content": content} for content in [*files, files[0][:500]]]


def _random_responses(rng):
    def make_child():
        columns = {key: rng.choice(JSON_VALUES) for key in rng.sample(JSON_KEYS, 7)}
        columns |= rng.choice(
            [{}, {"position": None}, {"position": ' "Ash": 1.00000000000000001, '}]
        )
        return rng.choice([{}, {"name": None}, *[{"name": " Fund"}] * 2]) | rng.choice(
            [
                {},
                *[{"columns": columns}] * 8,
                {"columns": columns, "children": [{"name": "lot"}]},
            ]
        )

    def make_body():
        total = rng.choice(
            [{}, *[{"children": [make_child() for _ in range(rng.randrange(7))]}] * 6]
        )
        result = json.dumps(
            {"meta": {}, "data": {"attributes": {"total": total}}},
            indent=rng.choice([None, 1]),
        )
        status = json.dumps(
            {
                "data": {
                    "attributes": {
                        "status": rng.choice(["Queued", "failed", "Timed Out"])
                    }
                }
            }
        )
        malformed = [
            None,
            "",
            "null",
            "[]",
            "<html>",
            result[:-1],
            result + "}",
            result + " x",
            f"[{result}]",
            f"{result},{result}",
            result.replace('"meta"', "'meta'"),
            result.replace('"meta"', '"other"'),
            '{"data": []}',
            "{}",
        ]
        return rng.choice([result, result, status, rng.choice(malformed)])

    poll_choices = {
        "job_id": range(50),
        "portfolio_id": range(20),
        "attempt": [1, 2, 3],
        "snapshot_date": ["2025-07-02", "2025-07-03", "2025-07-10", "2025-07-11"],
        "http_status": [None, 502, *[200] * 10],
    }
    slow_job = {"job_id": 99, "portfolio_id": 99, "snapshot_date": "2025-07-10"}
    timed_out_polls = [
        {**slow_job, "attempt": n, "body": "{}" if n <= 30 else "<html>"}
        for n in range(1, 33)
    ]
    return [
        {**poll, "body": make_body()} for poll in _random_rows(rng, poll_choices, 150)
    ] + timed_out_polls


def _make_synchronized_fund_rows():
    """Build rows for a fund whose investors pay capital calls on the same dates.

    Random sampling alone would not produce this pattern.
    """
    capital_calls = [
        {
            "txn_id": f"{owner_id} {trade_date}",
            "owner_id": owner_id,
            "entity_id": 15,
            "type": "Contribution",
            "trade_date": trade_date,
        }
        for owner_id in range(1, 6)
        for trade_date in DATES[1:6]
        if owner_id != 2 or trade_date not in DATES[2:4]
    ]
    instructions = [
        {"owner_id": 1, "entity_id": fund_id, "instrument": "elm  trust"}
        for fund_id in (14, 15, None)
    ]
    return (
        capital_calls,
        instructions,
        [{"owner_id": 1, "entity_id": 15, "security_name": "Elm Trust"}],
    )


def write_edge_case_dataset(folder, seed=0):
    rng = random.Random(seed)
    export_dates = [
        "2022-01-03",
        "2025-03-31",
        "2025-05-31",
        "2025-06-01",
        "2025-06-15",
        "2025-06-30",
        "2025-07-01",
    ]
    capital_calls, instructions, holdings = _make_synchronized_fund_rows()
    return write_dataset(
        folder,
        ledger_entries=[
            {**row, "export_date": rng.choice(export_dates)}
            for row in _random_rows(rng, LEDGER_CHOICES, 900)
        ]
        + capital_calls,
        register_rows=[
            {},
            *_random_rows(rng, REGISTER_CHOICES, 260),
            {},
            *instructions,
        ],
        holding_snapshots=_random_rows(rng, HOLDING_CHOICES, 160) + holdings,
        transfer_adjustments=[{}, *_random_rows(rng, ADJUSTMENT_CHOICES, 30)],
        ledger_exports=_random_ledger_exports(rng),
        register_workbooks=_random_register_workbooks(rng),
        holdings_responses=_random_responses(rng),
    )
