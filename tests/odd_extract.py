"""Generate a small, fully synthetic extract covering the edge cases its schemas allow."""

import hashlib
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import HEADER
from tillhouse.schemas import columns
from tillhouse.sources.extracts import EXTRACT_TABLES

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 1, 1, 23, 59, 59, 999_999, UTC)

SCHEMAS = {
    **EXTRACT_TABLES,
    "lineitem": columns(
        l_orderkey="bigint",
        l_partkey="bigint",
        l_quantity="double",
        l_extendedprice="double",
    ),
    "orders": columns(o_orderkey="bigint", o_custkey="bigint", o_orderdate="timestamp"),
}

# Deliberately malformed raw field values.
INTEGER_TEXTS = [
    *(
        " 7 ",
        "\t7",
        "+7",
        "007",
        "2.9",
        "-2.9",
        "2.",
        "2.00",
        ".5",
        "-.5",
        ".",
        "1e3",
        "-",
        " ",
    ),
    *(
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "７",
        "7 ",
        "2.9x",
        None,
    ),
]
PRICE_TEXTS = [
    *(
        "1.005",
        "0.125",
        "-0",
        "00.0",
        "1e7",
        "5e-4",
        "1.5d",
        "2F",
        ".5",
        "5.",
        "NaN",
        "nan",
        "inf",
    ),
    *("-Infinity", "1e400", "123456789.125", "$5", "0x1p3", "1e", " ", None),
]
DATE_TEXTS = [
    *(
        "2024-2-9",
        "2024-02",
        "2024",
        "2024-02-30",
        "2024/02/09",
        "09-02-2024",
        "13.02.2024",
        "x",
    ),
    *(
        "02.02.2024",
        "2024-02-09 10:15:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-",
        None,
    ),
]
FAR_OFF_DATE_TEXTS = ["1/10/2025", "23/03/09", "0000-01-01", "-2024-02-09", "9/10/2025"]

CLEAN_HEADER = HEADER.rstrip(";")
FILES = {
    "sales_data_20250102.csv": HEADER,
    "50% off+more [v2] {a,b}*.csv": f"{CLEAN_HEADER},Note {{v1.2}},`tick`,_metadata",
    "_hidden.csv": f'{CLEAN_HEADER.upper()},"a, \\"b\\"",code,CODE,,;;;',
    "till 10:30 größe.csv": HEADER,
    "it's #1?.csv": f"{CLEAN_HEADER},SYS_IMPORTED_AT,file_name",
    "repeats.csv": HEADER,
    "far_off.csv": HEADER,
    "collides.csv": f"{CLEAN_HEADER},a,a,a6",
    "no_price.csv": "order_id,customer_id,product_id,quantity,order_date",
    "empty.csv": HEADER,
}


class _TableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.fact_sales = self._facts()
        self.silver_sales = self._silver()
        self.bronze_sales = [
            (
                *self._fields(self._key(), DATE_TEXTS + FAR_OFF_DATE_TEXTS),
                START,
                f"landing/{n % 2}",
            )
            for n in range(600)
        ] + [(None, "", None, None, None, None, START, "landing/nulls")]
        self.landing_files = [
            (name, header, START + timedelta(days=n // 2))
            for n, (name, header) in enumerate(FILES.items())
        ]
        lines = [
            (name, line)
            for name in (*FILES, "unknown.csv")
            for line in self._lines(name)
        ]
        self.landing_lines = [(7 * n - 50, *line) for n, line in enumerate(lines)]
        self.random.shuffle(self.landing_lines)
        requested_files = [None, *list(FILES)[1:], "*.csv", ""]
        self.load_runs = [
            (100 - n, START + timedelta(days=1), name, START + timedelta(hours=n // 2))
            for n, name in enumerate(requested_files)
        ]
        self.orders = [
            (n, self._or(n % 5, None), self._or(START, None)) for n in range(30)
        ]
        self.lineitem = [
            (
                n % 40,
                self._or(n % 7, None),
                self._or(2.9, -2.9, NAN, INF, 3e9, None),
                self._price(),
            )
            for n in range(200)
        ]

    def _or(self, default, *edge_cases, share=0.15):
        return (
            self.random.choice(edge_cases) if self.random.random() < share else default
        )

    def _key(self):
        order_id = self.random.randrange(150)
        customer_id = self._or(
            order_id % 60, self.random.randrange(70), None, -1, share=0.05
        )
        product_id = self._or(
            int(self.random.paretovariate(0.6)) % 12, None, 2**62, share=0.05
        )
        return self._or(order_id, None, 2**40, -3, share=0.05), customer_id, product_id

    def _price(self):
        base_price = self.random.choice([9.99, 9.99, 10.5, 12.0])
        return self._or(
            base_price, None, NAN, INF, -INF, 0.0, -4.0, 1.005, 999.0, 5e-4, 2e7
        )

    def _sale(self, key, loaded_at):
        quantity = self._or(self.random.randint(1, 5), None, 0, -1, -2, 2_000_000)
        price = self._price()
        total = None if None in (quantity, price) else round(quantity * price, 2) + 0.0
        order_date = date(2025, 1, 5) - timedelta(
            days=int(self.random.expovariate(1 / 90))
        )
        order_date = self._or(
            order_date, None, date(1900, 1, 1), date(2099, 12, 31), share=0.08
        )
        values = (
            *key,
            quantity,
            price,
            self._or(total, 1.005, -0.125, None, share=0.03),
            order_date,
        )
        hash_input = ",".join(str(value) for value in values if value is not None)
        return (
            *values,
            hashlib.sha256(hash_input.encode()).hexdigest(),
            loaded_at,
            "landing/any.csv",
        )

    def _facts(self):
        rows = []
        for n in range(900):
            loaded_at = START - timedelta(days=self.random.randrange(0, 80, 2))
            sale = self._sale((1, 1, 1) if n % 3 == 0 else self._key(), loaded_at)
            partition = (f"{sale[6]:%Y}", f"{sale[6]:%m}") if sale[6] else (None, None)
            partition = self._or(
                partition, ("1999", "07"), ("2024", None), (None, "03"), share=0.04
            )
            rows.append((*sale, *partition, self._or(None, START)))
        return rows + rows[:40]

    def _silver(self):
        existing_keys = sorted({row[:3] for row in self.fact_sales}, key=str)
        new_keys = [(500 + n, n % 3, 20 + n % 2) for n in range(12)]
        edge_case_batches = [
            [new_keys[0], new_keys[0], new_keys[1], (1, 1, 1)],
            [new_keys[2], (1, 1, 1), (1, 1, 1)],
            [new_keys[2], new_keys[2], new_keys[0], *new_keys[4:]],
            [new_keys[1], new_keys[1], new_keys[3]],
            [new_keys[2], new_keys[0], (1, 1, 1), *new_keys[6:]],
            [new_keys[4], new_keys[4]],
        ]
        rows = []
        for n, keys in enumerate(edge_case_batches):
            sampled_keys = [
                key for key in self.random.sample(existing_keys, 40) if key not in keys
            ]
            loaded_at = START + timedelta(days=n)
            rows += [
                self._sale(key, loaded_at)
                for key in [*keys, *sampled_keys, (None, 1, 1)]
            ]
        replayed_rows = [row for row in rows if row[8] == START + timedelta(days=4)]
        return rows + [
            (*row[:8], row[8] + timedelta(microseconds=1), row[9])
            for row in replayed_rows
        ]

    def _fields(self, key, date_texts):
        ids = [
            self._or(None if n is None else str(n), *INTEGER_TEXTS, share=0.05)
            for n in key
        ]
        return (
            *ids,
            self._or("3", *INTEGER_TEXTS, share=0.5),
            self._or("9.99", *PRICE_TEXTS, share=0.5),
            self._or("2024-12-31;;;;;;;", *date_texts, share=0.3),
        )

    def _lines(self, file_name):
        if file_name == "empty.csv":
            return []
        keys = [
            (order_id, order_id % 60, 1)
            for order_id in self.random.sample(range(10, 170), 30)
        ]
        extra_fields = [
            "",
            "",
            "",
            ",x",
            ',"a, \\"b\\"",,y',
            ',"",1,2,3,4,5',
            ",é " + "long " * 2000,
        ]
        lines = [
            ",".join(field or "" for field in self._fields(key, DATE_TEXTS))
            + self.random.choice(extra_fields)
            for key in keys
        ]
        if file_name == "repeats.csv":
            lines += ["1,1,1,1,1,2024"] * 2
        if file_name == "far_off.csv":
            lines += [f"1,1,1,1,1,{text}" for text in FAR_OFF_DATE_TEXTS]
        return [
            "",
            *lines,
            " \t",
            FILES.get(file_name, HEADER),
            "#5,6",
            ",,,,,",
            '"8",,"9"',
        ]


def write_edge_case_extract(output_dir, seed=1, empty=False):
    tables = _TableGenerator(seed)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row)) for row in getattr(tables, name) if not empty
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
