"""Tests for the CLI and config loading. All hosts and passwords are fake."""

import csv
from pathlib import Path

import pytest

from marketlake import schemas
from marketlake.cli import main
from marketlake.config import Config, ConfigError
from tests.support import day, item

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "marketlake.example.toml"

DEPLOYMENT_CONFIG = """
lake = "${TRIAL}/lake"
databases.shop.url = "${SHOP_URL}"
topic = { kind = "folder", path = "${TRIAL}/topic" }
publish = [{ kind = "database", database = "shop", names = { daily_sales = "sales_per_day" } }]

[sources]
order_items = { kind = "landing" }
customers = { kind = "database", database = "shop", name = "customers" }
products = { kind = "csv", path = "${TRIAL}/products.csv" }
sellers = { kind = "csv", path = "${TRIAL}/sellers.csv" }
"""


def write_csv(path: Path, columns, rows: list[dict]) -> str:
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def test_example_config_loads(monkeypatch):
    monkeypatch.setenv("SHOP_PASSWORD", "made-up")
    config = Config.load(str(EXAMPLE_CONFIG_PATH))
    assert config.sources["customers"].database.properties["password"] == "made-up"
    assert config.sources["sellers"].columns == schemas.SELLERS
    assert config.store.sequence_by == "msg_offset"
    assert "made-up" not in repr(config)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "lake is missing"),
        ('lake = "x"\nlakes = 2', "Unknown settings: lakes"),
        ('lake = "${NOT_SET_ANYWHERE}"', "NOT_SET_ANYWHERE is not set"),
        ('lake = "x"\nsources.a.kind = "tape"', "no source a of kind 'tape'"),
        ('lake = "x"\nsources.a = { kind = "parquet", folder = "y" }', "folder"),
        (
            'lake = "x"\nsources.a = { kind = "database", database = "b", name = "c" }',
            "no database 'b'",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, complaint):
    (tmp_path / "config.toml").write_text(text)
    with pytest.raises(ConfigError, match=complaint):
        Config.load(f"{tmp_path}/config.toml")


def test_lists_jobs_and_exits_with_error_on_unknown_job(capsys):
    main(["jobs"])
    assert "Report sales per day" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        main(["job", "nonsense", "anywhere"])
