"""Test publishing to Hive. Runs in a subprocess because Hive support can only be enabled at session startup."""

import subprocess
import sys
from pathlib import Path

from tests.support import item, write_extracts

PUBLISH_SCRIPT = """
import sys

from marketlake.plans import jobs
from marketlake.session import build_session

data, folder = sys.argv[1:]
embedded = {
    "spark.sql.warehouse.dir": f"{folder}/warehouse",
    "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:{folder}/metastore;create=true",
    "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={folder}/derby.log",
    "spark.sql.shuffle.partitions": "1",
}
spark = build_session(master="local[2]", hive=True, settings=embedded)
for _ in range(2):
    jobs.publish_gold_reports(spark, data, "reports")
print(spark.conf.get("spark.sql.catalogImplementation"), len(spark.catalog.listTables("reports")))
print(*spark.table("reports.daily_sales").first())
"""


def test_publishes_reports_to_embedded_hive_metastore(tmp_path):
    command = [
        sys.executable,
        "-c",
        PUBLISH_SCRIPT,
        write_extracts(tmp_path / "data", order_items=[item(1)]),
        str(tmp_path),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.splitlines()[-2:] == [
        "hive 5",
        "2025-03-01 12.0",
    ], result.stderr[-2000:]
