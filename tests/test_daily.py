import json
import logging
import time
from datetime import date

import pytest

from tests.support import HEADER, write_landing_file
from tillhouse import cli

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)

# Chosen so similar average metrics all differ. Includes a duplicate key and a null customer ID.
SALES = [
    "1,10,100,2,10,2025-01-01",
    "1,10,200,1,40,2025-01-01",
    "2,10,100,6,20,2025-01-01",
    "3,10,100,0,60,2025-01-01",
    "4,20,100,4,15,2025-01-01",
    "4,20,100,8,5,2025-01-01",
    "5,30,300,0,9,2025-01-01",
    "6,,400,3,,2025-01-01",
]


def test_command_line(lake, capsys):
    def run_cli(command, *args):
        exit_code = cli.main([command, lake.root, "--name", lake.name, *args])
        return exit_code, capsys.readouterr().out

    write_landing_file(lake, "sales_data_20250101.csv", HEADER, *SALES)
    exit_code, stdout = run_cli("run", "--date", "2025-01-01")
    assert (exit_code, json.loads(stdout)["rows_inserted"]) == (0, 8)
    assert run_cli("run", "--date", "2025-01-02") == (1, "")
    query = f"SELECT max(revenue) FROM {lake.name}_gold.tb_customer_summary"
    assert "180.0" in run_cli("sql", query)[1]
    missing_driver_args = [
        "--warehouse",
        "jdbc:none",
        "--jdbc-driver",
        "no.Such",
        "--retry-seconds",
        "0",
    ]
    assert cli.main(["publish", lake.root, *missing_driver_args]) == 1
    assert "no.Such" in capsys.readouterr().err
    run_cli("undo")
    assert "NULL" in run_cli("sql", query)[1]
