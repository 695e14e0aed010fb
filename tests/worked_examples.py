"""Small synthetic datasets with hand-computed expected rows for each query.

Dates and timestamps are ISO strings. All timestamps are at midnight UTC.
"""

import hashlib
import math
from typing import NamedTuple

NAN, INF = float("nan"), float("inf")
FIELDS = "order_id,customer_id,product_id,quantity,price,order_date"
D1, D2, D3, D4, D5 = (f"2025-01-0{day}" for day in range(1, 6))
JAN, FEB, MAR, APR = (f"2024-0{month}-01" for month in range(1, 5))


class Example(NamedTuple):
    query: str
    tables: dict[str, list]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def make_sale(
    order=1,
    customer=1,
    product=1,
    n=1,
    price=1.0,
    total=1.0,
    day=JAN,
    at=D1,
    **overrides,
):
    """Build a row for the silver or fact table."""
    return {
        **dict(zip(FIELDS.split(","), (order, customer, product, n, price, day))),
        "total_price": total,
        "sys_hash": "same",
        "sys_imported_at": at,
        "sys_imported_from": "landing/a.csv",
        "sale_year": day and day[:4],
        "sale_month": day and day[5:7],
        **overrides,
    }


def make_bronze_rows(column, *values):
    """Build one bronze row per value, leaving all source columns except `column` null."""
    return [
        {column: value, "sys_imported_at": D1, "sys_imported_from": "f"}
        for value in values
    ]


def make_line_rows(**lines_by_file):
    rows = [
        (file_name, line)
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_fact_example(query, facts, expected, **options):
    return Example(query, {"fact_sales": facts}, expected, **options)


AUDIT_EXAMPLES = [
    Example(
        "landing_delivery_audit",
        {
            "load_runs": [
                (1, D1, "", D2),
                (2, D1, "late", D2),
                (3, D1, "late", D4),
                (4, D1, "twice", D2),
                (5, D1, "twice", D3),
                (6, D1, "bare", D2),
                (7, D1, "Spare", D2),
            ],
            "landing_files": [
                ("sales_data_20250101.csv", "h", D2),
                ("late", "h", D3),
                *[(name, "h", D1) for name in ("twice", "bare", "spare")],
            ],
            "landing_lines": make_line_rows(
                **{"sales_data_20250101.csv": ["", ""], "stray": ["x"]}
            ),
        },
        [
            ("sales_data_20250101.csv", D2, 2, 1, D2, "ok"),
            ("late", D3, 0, 2, D2, "late"),
            ("twice", D1, 0, 2, D2, "reloaded"),
            ("bare", D1, 0, 1, D2, "empty"),
            ("Spare", None, 0, 1, D2, "missing"),
            ("spare", D1, 0, 0, None, "never_loaded"),
            ("stray", None, 1, 0, None, "missing"),
        ],
    ),
    Example(
        "landing_schema_drift",
        {
            "landing_files": [
                ("f", "ORDER_ID,customer id,,x,X,price,(price),quantity;;", D1)
            ],
            "landing_lines": make_line_rows(
                f=['1,"a,b",,,,2', "1, ", " \t", "1,,,,,,,3,surplus"]
            ),
        },
        [
            ("f", 0, "ORDER_ID", "expected", 3),
            ("f", 1, "customerid", "extra", 2),
            ("f", 2, "_c2", "extra", 0),
            ("f", 3, "x3", "extra", 0),
            ("f", 4, "X4", "extra", 0),
            ("f", 5, "price", "collision", 1),
            ("f", 6, "price", "collision", 0),
            ("f", 7, "quantity", "expected", 1),
            ("f", None, "customer_id", "missing", None),
            ("f", None, "product_id", "missing", None),
            ("f", None, "order_date", "missing", None),
        ],
    ),
    Example(
        "landing_malformed_lines",
        {
            "landing_files": [("f", "a,b", D1)],
            "landing_lines": make_line_rows(
                f=['1,"x,\\",y"', " ", "a,b", "1", "1,2,", "1,"], g=[""]
            ),
        },
        [
            (2, "f", " ", "blank", 0, 2),
            (3, "f", "a,b", "repeated_header", 2, 2),
            (4, "f", "1", "too_few_fields", 1, 2),
            (5, "f", "1,2,", "too_many_fields", 3, 2),
            (7, "g", "", "unknown_file", 0, None),
        ],
    ),
    Example(
        "landing_line_trace",
        {
            "fact_sales": [make_sale(9, 9, 9)],
            "load_runs": [
                (7, D1, "a", D1),
                (5, D1, "b", D2),
                (3, D1, "c", D3),
                (1, D1, "c", D4),
            ],
            "landing_files": [(name, FIELDS, D1) for name in "abcd"],
            "landing_lines": make_line_rows(
                a=["1,1,1", " ", "2,2,2", "3,x,3"],
                b=["2,2,2", "9,9,9", "9,9,9"],
                c=["1,1,1"],
                d=["4"],
            ),
        },
        [
            (1, "a", "overwritten", 1, 1, 1, 1, 7, 3),
            (2, "a", "blank", None, None, None, 0, None, None),
            (3, "a", "current", 2, 2, 2, 1, 7, None),
            (4, "a", "keyless", 3, None, 3, 1, 7, None),
            *[
                (n, "b", "run_stopped", None, None, None, 0, None, None)
                for n in (5, 6, 7)
            ],
            (8, "c", "current", 1, 1, 1, 2, 1, None),
            (9, "d", "not_selected", None, None, None, 0, None, None),
        ],
    ),
    Example(
        "bronze_column_profile",
        {
            "bronze_sales": make_bronze_rows(
                "price", "a", "a", "B", "B", "", None, "😀😀 ", "\tb"
            )
        },
        [
            ("f", "price", 8, 1, 5, 2, 3, "B", 2),
            ("f", "quantity", 8, 8, 0, 0, None, None, 0),
        ],
        where="column_name IN ('price', 'quantity')",
    ),
    Example(
        "silver_cast_loss_report",
        {
            "bronze_sales": make_bronze_rows(
                "quantity", " 7", "7.0", "7.5", "", "3000000000"
            )
            + make_bronze_rows("price", "1e3", "nan", "$5")
            + make_bronze_rows(
                "order_date", "2024-1-5;;", "2024-01", "24/01/05", "2024-02-30"
            )
        },
        [("f", "quantity", 7, 2, 1, 2), ("f", "price", 9, 1, 1, 1)]
        + [("f", "order_date", 8, 1, 2, 1)],
        where="n_missing < 12",
    ),
    Example(
        "order_date_recovery",
        {
            "bronze_sales": make_bronze_rows(
                "order_date", "2024-13-45;;", None, "2024/3/9 10:15", "13.1.2024"
            )
            + make_bronze_rows(
                "order_date",
                "13.1.2024",
                "2/1/2024",
                "2/2/2024",
                "29.2.2023",
                "1899/1/1",
            )
        },
        [
            ("f", "2024/3/9 10:15", 1, "recovered", "2024-03-09"),
            ("f", "13.1.2024", 2, "recovered", "2024-01-13"),
            ("f", "2/1/2024", 1, "ambiguous", None),
            ("f", "2/2/2024", 1, "recovered", "2024-02-02"),
            ("f", "29.2.2023", 1, "unreadable", None),
            ("f", "1899/1/1", 1, "unreadable", None),
        ],
    ),
    Example(
        "resent_batch_overlap",
        {
            "silver_sales": [
                make_sale(at=at, sys_hash=row_hash)
                for at, row_hashes in {
                    D1: "aab",
                    D2: "aba",
                    D3: "abb",
                    D4: "bc",
                    D5: "z",
                }.items()
                for row_hash in row_hashes
            ]
        },
        [
            (D1, D2, 2, 2, 1.0, True),
            (D1, D3, 2, 2, 1.0, False),
            (D2, D3, 2, 2, 1.0, False),
        ]
        + [(at, D4, 1, 2, 0.5, False) for at in (D1, D2, D3)],
    ),
    make_fact_example(
        "late_arrival_profile",
        [make_sale(day=f"2024-01-{day:02}", at="2024-01-20") for day in range(1, 22)]
        + [
            make_sale(day="2023-12-31", at="2024-01-31", sys_updated_at=FEB),
            make_sale(day=None, at=MAR),
        ],
        [
            (JAN, 22, 0, 1, 1, 1, 10, 19, 31, 31),
            (MAR, 1, 1, 0, 0, 0, None, None, None, None),
        ],
    ),
    make_fact_example(
        "load_drift_monitor",
        [
            make_sale(at=f"2024-01-{day:02}", price=None if day == 12 else NAN)
            for day, n_rows in enumerate([4] * 7 + [8, 0, 10, 2, 1], 1)
            for _ in range(n_rows)
        ]
        + [make_sale(at="2024-01-30")] * 3,
        [
            ("2024-01-07", 4, 0, 6, 24, 0, "no_baseline"),
            ("2024-01-08", 8, 0, 7, 28, 0, "ok"),
            ("2024-01-09", 0, 0, 8, 36, 0, "no_load"),
            ("2024-01-10", 10, 0, 8, 36, 0, "high_volume"),
            ("2024-01-11", 2, 0, 9, 46, 0, "low_volume"),
            ("2024-01-12", 1, 1, 10, 48, 0, "incomplete"),
            ("2024-01-29", 0, 0, 11, 49, 1, "no_load"),
            ("2024-01-30", 3, 0, 10, 45, 1, "ok"),
        ],
        where="day(load_day) BETWEEN 7 AND 12 OR day(load_day) >= 29",
    ),
    Example(
        "merge_ambiguous_keys",
        {
            "fact_sales": [make_sale(1)] * 2 + [make_sale(2)] * 2 + [make_sale(None)],
            "silver_sales": [
                make_sale(1),
                make_sale(1),
                make_sale(1, sys_hash="other"),
                make_sale(2),
                make_sale(2, at=D2),
            ]
            + [make_sale(None), make_sale(3)] * 2,
        },
        [(D1, 1, 1, 1, 3, 2, 2)],
    ),
    Example(
        "merge_partition_impact",
        {
            "fact_sales": [
                make_sale(1),
                make_sale(1, sys_hash="old"),
                make_sale(2, day=None),
                make_sale(None),
            ],
            "silver_sales": [
                make_sale(1, day=MAR),
                make_sale(2),
                make_sale(2),
                make_sale(3, day=None),
            ]
            + [make_sale(None, day=FEB)] * 2,
        },
        [
            (D1, "2024", "01", 0, 1, 1, 0, 3),
            (D1, None, None, 1, 0, 0, 1, 1),
            (D1, "2024", "02", 2, 0, 0, 0, 0),
        ],
    ),
    make_fact_example(
        "fact_integrity_audit",
        [
            make_sale(
                1,
                price=1.005,
                total=1.01,
                sys_hash=sha256("1,1,1,1,1.005,1.01,2024-01-01"),
            ),
            make_sale(
                2, price=NAN, total=NAN, day=None, sys_hash=sha256("2,1,1,1,NaN,NaN")
            ),
            make_sale(
                3,
                price=2e23,
                total=2e23,
                day=None,
                sys_hash=sha256("3,1,1,1,2.0E23,2.0E23"),
            ),
            make_sale(4, price=None, sys_hash=sha256("4,1,1,1,1.0,2024-01-01")),
            *[make_sale(5, sale_month="02")] * 2,
        ],
        [(4, True, False, False), (5, False, True, True), (5, False, True, True)],
        columns="order_id bad_total bad_hash misfiled",
    ),
    make_fact_example(
        "fact_superseded_keys",
        [
            make_sale(1, 7, n=2),
            make_sale(1, 7, n=None),
            make_sale(1, None, n=None),
            make_sale(1, 9),
            make_sale(2, None),
        ]
        + [
            make_sale(1, 8, at=D2),
            make_sale(1, 9, at=D2),
            make_sale(1, None, at=D3),
            make_sale(2, None, at=D2),
        ],
        [(1, 1, 7, 9, D2, 2, 2), (1, 1, None, 9, D2, 1, 0)],
    ),
]

# The first order's four amounts sum to 16. The second order's amounts overflow any decimal type.
EXTREME_VALUE_SALES = [
    make_sale(1, 1, 1, total=total) for total in (1e30, 1e17 + 16, -1e30, -1e17)
]
EXTREME_VALUE_SALES += [
    make_sale(2, 2, 1, total=1e40, day=FEB),
    make_sale(2, 2, 1, total=1e40, day=FEB),
]

REPORT_EXAMPLES = [
    make_fact_example(
        "monthly_revenue_sql",
        [
            make_sale(1, 1, total=1.005),
            make_sale(1, None, total=0.99),
            make_sale(None, 2, total=NAN),
        ]
        + [
            make_sale(total=-1.0, day=FEB),
            make_sale(total=4.0, day=MAR),
            make_sale(total=3.0, day=D5),
        ]
        + [make_sale(day=None)],
        [
            (JAN, 3, 1, 2, 2.0, 2.0, None, None),
            (FEB, 1, 1, 1, -1.0, 1.0, -1.5, None),
            (MAR, 1, 1, 1, 4.0, 5.0, None, None),
            (D1, 1, 1, 1, 3.0, 3.0, None, 0.5),
        ],
    ),
    make_fact_example(
        "order_totals",
        [
            make_sale(1, None, 1, 2, total=0.1, day=FEB),
            make_sale(1, None, None, None, total=0.2),
        ]
        + [
            make_sale(2, None, total=0.5, day=None),
            make_sale(1, 7, n=-1, total=INF),
            make_sale(None, 7),
        ],
        [
            (1, None, JAN, 2, 1, 2, 0.3, 0.4),
            (2, None, None, 1, 1, 1, 0.5, 0.4),
            (1, 7, JAN, 1, 1, -1, 0.0, 0.0),
        ],
    ),
    make_fact_example(
        "revenue_rollup",
        [
            make_sale(1, 1, 1),
            make_sale(1, 2, None, day=FEB),
            make_sale(1, None, 1, None, total=NAN, day=None),
        ],
        [
            ("product", 2024, 1, 1, 1, 1, 1, 1, 1.0),
            ("product", 2024, 2, None, 1, 1, 1, 1, 1.0),
            ("product", None, None, 1, 1, 1, 0, 0, 0.0),
            ("month", 2024, 1, None, 1, 1, 1, 1, 1.0),
            ("month", 2024, 2, None, 1, 1, 1, 1, 1.0),
            ("month", None, None, None, 1, 1, 0, 0, 0.0),
            ("year", 2024, None, None, 2, 1, 2, 2, 2.0),
            ("year", None, None, None, 1, 1, 0, 0, 0.0),
            ("all", None, None, None, 3, 1, 2, 2, 2.0),
        ],
    ),
    make_fact_example(
        "top_products_per_month",
        [make_sale(product=n) for n in range(1, 13)]
        + [
            make_sale(product=12, total=3.0, day=FEB),
            make_sale(product=13, total=-3.0, day=FEB),
        ]
        + [make_sale(product=12, day=APR), make_sale(product=None, day=APR)],
        [(JAN, n, n, 1.0, 1 / 12, None) for n in range(1, 11)]
        + [(FEB, 1, 12, 3.0, None, 12), (FEB, 2, 13, -3.0, None, None)]
        + [(APR, 1, 12, 1.0, 1.0, None)],
    ),
    make_fact_example(
        "product_daily_trend",
        [
            make_sale(n=n, total=total, day=f"2024-01-{day:02}")
            for day, n, total in [
                (1, 1, 0.1),
                (7, 2, 0.2),
                (8, None, NAN),
                (28, -4, 1),
                (29, 8, 2),
            ]
        ],
        [
            (1, JAN, 1, 0.1, 1, 0.1, 1, 0.1, 1),
            (1, "2024-01-07", 2, 0.2, 3, 0.3, 3, 0.3, 3),
            (1, "2024-01-08", 0, 0.0, 2, 0.2, 3, 0.3, 3),
            (1, "2024-01-28", -4, 1.0, -4, 1.0, -1, 1.3, -1),
            (1, "2024-01-29", 8, 2.0, 4, 3.0, 6, 3.2, 7),
        ],
    ),
    make_fact_example(
        "customer_revenue_ranking",
        [
            make_sale(customer=n, total=total)
            for n, total in enumerate([80, 10, 5, 5, 0, -7], 1)
        ]
        + [make_sale(customer=None, total=99)],
        [
            (1, 80, 1, 0.8, "A"),
            (2, 10, 2, 0.9, "B"),
            (3, 5, 3, 0.95, "B"),
            (4, 5, 4, 1, "C"),
        ]
        + [(5, 0, 5, 1, "C"), (6, -7, 6, 1, "C")],
    ),
    make_fact_example(
        "customer_rfm_scores",
        [
            make_sale(None, 1, total=9, day="2024-12-31"),
            make_sale(1, 2, total=5, day="2024-12-30"),
        ]
        + [
            make_sale(2, 3, total=2, day="2024-12-30"),
            make_sale(3, 3, total=3, day="2024-12-01"),
        ]
        + [make_sale(4, 3, day=D1), make_sale(5, 4, n=-1)],
        [(1, 1, 0, 9, 4, 1, 4), (2, 2, 1, 5, 1, 2, 1), (3, 2, 2, 5, 1, 4, 1)],
    ),
    make_fact_example(
        "cohort_retention",
        [
            make_sale(1, 1),
            make_sale(2, 2),
            make_sale(3, 1, day=MAR),
            make_sale(4, 1, day="2024-03-31", total=2.5),
        ]
        + [make_sale(5, 3, n=-1), make_sale(6, 3, day=FEB), make_sale(7, 2, day=D1)],
        [(JAN, 0, 2, 2, 1.0, 2.0), (JAN, 2, 2, 1, 0.5, 3.5), (FEB, 0, 1, 1, 1.0, 1.0)],
    ),
    make_fact_example(
        "customer_growth_accounting",
        [
            make_sale(1, 1),
            make_sale(2, 2),
            make_sale(3, 2, day=FEB),
            make_sale(4, 1, day=MAR),
            make_sale(5, 3, n=-1),
        ],
        [
            (JAN, 2, 2, 0, 0, 0),
            (FEB, 1, 0, 1, 0, 1),
            (MAR, 1, 0, 0, 1, 1),
            (APR, 0, 0, 0, 0, 1),
        ],
    ),
    make_fact_example(
        "repurchase_intervals",
        [
            make_sale(customer=customer, day=f"2024-12-{day}")
            for customer, days in {1: [22, 23, 23, 27], 2: [25, 27], 3: [10]}.items()
            for day in days
        ],
        [
            (1, 3, "2024-12-27", 2.5, 4, False),
            (2, 2, "2024-12-27", 2.0, 2, True),
            (3, 1, "2024-12-10", None, None, None),
        ],
    ),
    make_fact_example(
        "returns_matching",
        [
            make_sale(1, n=9),
            make_sale(2, n=3),
            make_sale(2, n=4),
            make_sale(None, day=FEB),
            make_sale(3, day=MAR),
        ]
        + [
            make_sale(4, None),
            make_sale(5, n=-1, day=FEB),
            make_sale(6, n=-1, day=MAR),
            make_sale(7, None, n=-1),
        ]
        + [make_sale(8, n=-1, day=None)],
        [
            (5, 1, 1, -1, FEB, 2, JAN, 4, 31),
            (6, 1, 1, -1, MAR, 3, MAR, 1, 0),
            (7, None, 1, -1, JAN, None, None, None, None),
            (8, 1, 1, -1, None, None, None, None, None),
        ],
    ),
    make_fact_example(
        "product_price_periods",
        [make_sale(price=price) for price in (2, 3, 3, 2, 0, 0, 0)]
        + [make_sale(price=2, day="2024-01-09"), make_sale(price=INF, day=FEB)]
        + [make_sale(price=5, day=MAR), make_sale(price=2, day=APR)],
        [(1, JAN, MAR, 2, None, 2), (1, MAR, APR, 5, 2, 1), (1, APR, None, 2, 5, 1)],
    ),
    make_fact_example(
        "missing_price_fill",
        [
            make_sale(price=2, day=FEB),
            make_sale(price=0, day=MAR),
            make_sale(price=5, day=APR),
        ]
        + [
            make_sale(2, price=None),
            make_sale(3, price=NAN, day=MAR),
            make_sale(4, price=-INF, day=APR),
        ]
        + [make_sale(5, price=None, day=None)],
        [(2, None, None), (3, FEB, 2), (4, APR, 5), (5, None, None)],
        columns="order_id price_date filled_price",
    ),
    make_fact_example(
        "price_outliers",
        [
            make_sale(n, price=price)
            for n, price in enumerate([0, 1.9, 2, 8, 9, 32, 33, NAN])
        ]
        + [make_sale(9, price=price, day=FEB) for price in (1, 1, 1, 99, -1)],
        [(0, 1, 1, JAN, 0, 8, 6, "low"), (1, 1, 1, JAN, 1.9, 8, 6, "low")]
        + [(6, 1, 1, JAN, 33, 8, 6, "high")],
    ),
    make_fact_example(
        "price_volume_bridge",
        [
            make_sale(n=3, total=0.3),
            make_sale(n=7, total=0.7, day=FEB),
            make_sale(n=2, total=1, day=MAR),
        ]
        + [
            make_sale(n=-1, day=MAR),
            make_sale(total=NAN, day=APR),
            make_sale(day="2024-05-01"),
        ],
        [(1, FEB, 7, 3, 0.7, 0.3, 0.4, 0), (1, MAR, 2, 7, 1, 0.7, -0.5, 0.8)],
    ),
    make_fact_example(
        "product_return_rates",
        [
            make_sale(n=2),
            make_sale(n=3),
            make_sale(n=-1, total=-1.5),
            make_sale(n=-2, total=NAN),
            make_sale(n=0),
        ]
        + [make_sale(product=2), make_sale(product=None, n=-1)],
        [
            (1, 4, 5, 3, 1.5, 0.5, 0.5 - 0.98 / math.sqrt(4 + 1.96**2)),
            (2, 1, 1, 0, 0, 0, 0),
        ],
    ),
    make_fact_example(
        "product_sales_gaps",
        [
            make_sale(product=product, day=f"2024-12-{day:02}")
            for product, days in enumerate(
                [range(1, 21), [1, *range(13, 32)], range(1, 20)]
            )
            for day in days
        ]
        + [make_sale(product=3, day=f"2024-{day}") for day in ["11-22", "11-23"]]
        + [make_sale(product=3, day=f"2024-12-{day}") for day in range(10, 28)]
        + [make_sale(product=None, at=D2)],
        [(0, "2024-12-21", 12, 1.6, True), (3, "2024-11-24", 16, 2.05, False)],
    ),
    make_fact_example(
        "heavy_keys_approx",
        [
            make_sale(n, 1 if n < 10 else None, 2 if n < 7 else 3 if n < 500 else n)
            for n in range(1000)
        ],
        [("customer_id", 1, 10, 1000), ("product_id", 3, 493, 1000)],
    ),
    make_fact_example(
        "price_elasticity",
        [make_sale(product=1, n=16 // price, price=price) for price in (1, 2, 4, 8) * 5]
        + [make_sale(product=2, n=3, price=price) for price in (1, 2, 3, 0, INF) * 7]
        + [make_sale(product=3, price=price) for price in (1, 2) * 10]
        + [make_sale(product=4, price=price) for price in range(1, 20)],
        [(1, 20, 4, -1, math.log(16), 1), (2, 21, 3, 0, math.log(3), None)],
    ),
    *(
        make_fact_example(
            query, EXTREME_VALUE_SALES, [(16,), (2e40,)], columns="revenue"
        )
        for query in """monthly_revenue_sql order_totals top_products_per_month product_daily_trend
            customer_revenue_ranking customer_rfm_scores cohort_retention""".split()
    ),
    make_fact_example(
        "revenue_rollup",
        EXTREME_VALUE_SALES,
        [(16,)] * 2 + [(2e40,)] * 4,
        columns="revenue",
    ),
    make_fact_example(
        "price_volume_bridge", EXTREME_VALUE_SALES, [(1, FEB, 2, 4, 2e40, 16, -8, 2e40)]
    ),
]
