"""Every query with an independent SQL statement returns the same rows as that SQL in DuckDB.

Run on the smallest tables and on the odd tables (nulls, repeated rows,
repeated keys, dirty ids), which exercise the edge cases.
"""

import pytest

from sql_comparison import check_against_sql, data_root
from storepulse import jobs
from storepulse.sqlfiles import sql_files

NAMES = sorted(n for n in sql_files() if hasattr(jobs, n))


def test_every_sql_file_has_a_job():
    assert set(sql_files()) <= {n for n in dir(jobs) if not n.startswith("_")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder):
    check_against_sql(spark, getattr(jobs, name), name, str(data_root() / folder))
