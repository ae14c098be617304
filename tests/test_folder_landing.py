"""Landing a folder as it fills, and warehouses that follow it; all files are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.conftest import as_bag
from vaultmart.plans import folder_build
from vaultmart.sources import incremental_landing, tables

RUN_AT = dt.datetime(2026, 7, 1)


def bag(df):
    return as_bag(df.collect(), df.columns)


def order(number: int, day: int, amount: float = 5, customer: str = "c1", status: str = "placed") -> dict:
    return {"order_id": str(number), "customer_id": customer, "amount": amount, "status": status, "order_time": f"2026-05-{day:02d}T10:00:00"}


def put(folder, path: str, records, at: int = 0) -> None:
    """A file holding the records, or the text itself, modified ``at`` hours into 2026-05-10."""
    file = folder / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(records if isinstance(records, str) else json.dumps(records))
    seconds = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc).timestamp() + 3600 * at
    os.utime(file, (seconds, seconds))


def test_each_file_is_opened_once(spark, tmp_path):
    folder, root = tmp_path / "in", tables.new_work_dir(spark, "folder-landing")
    put(folder, "orders/2026/05/09/a b%20.json", [order(1, 9), order(2, 9)])
    put(folder, "orders/2026/05/09/bad.json", "[{")
    put(folder, "orders/2026/05/09/note.txt", "[1]")
    incremental_landing.land_folder(spark, str(folder), root, RUN_AT, files_per_trigger=1)
    store = incremental_landing.landing_store(spark, root)
    assert as_bag(store.read().select("file_name", "outcome").collect(), ["file_name", "outcome"]) == {
        ("orders/2026/05/09/a b%20.json", "loaded"): 2, ("orders/2026/05/09/bad.json", "rejected"): 1}
    # A file that was read can change or become unreadable without any effect: it is not opened again.
    put(folder, "orders/2026/05/09/a b%20.json", "changed", at=5)
    put(folder, "customers/2026/05/08/late.json", [{"customer_id": "c1"}], at=-72)
    before = store.parts()
    incremental_landing.land_folder(spark, str(folder), root, RUN_AT)
    new = store.read([part for part in store.parts() if part not in before])
    assert [r.file_name for r in new.collect()] == ["customers/2026/05/08/late.json"]
    parts = store.parts()
    incremental_landing.land_folder(spark, str(folder), root, RUN_AT)
    assert store.parts() == parts


@pytest.mark.parametrize("stored_first", [True, False])
def test_stop_within_a_batch(spark, tmp_path, stored_first):
    """A stop before or after a batch is stored: the next run neither loses nor repeats it."""
    folder, root = tmp_path / "in", tables.new_work_dir(spark, "stopped-landing")
    put(folder, "orders/2026/05/09/a.json", [order(1, 9)])
    put(folder, "orders/2026/05/09/b.json", [order(2, 9)], at=1)

    def stop():
        raise RuntimeError("stopped")

    append = tables.AppendedTable.append
    try:
        if not stored_first:
            tables.AppendedTable.append = lambda *a, **k: stop()
        with pytest.raises(Exception, match="stopped"):
            incremental_landing.land_folder(spark, str(folder), root, RUN_AT, 1, after_batch=stop)
    finally:
        tables.AppendedTable.append = append
    assert len(incremental_landing.landing_store(spark, root).parts()) == stored_first
    incremental_landing.land_folder(spark, str(folder), root, RUN_AT, 1)
    assert sorted(r.file_name for r in incremental_landing.landing_tables(spark, root)["orders"].collect()) == [
        "orders/2026/05/09/a.json", "orders/2026/05/09/b.json"]


def test_retry_of_a_later_run(spark, tmp_path):
    """The retried run's rows are replaced where its new files come first by name; those of earlier runs stay."""
    root, once = tables.new_work_dir(spark, "later-retry"), tables.new_work_dir(spark, "later-once")
    runs = [dt.datetime(2026, 5, 10), dt.datetime(2026, 5, 11)]
    put(tmp_path / "a", "orders/2026/05/09/m.json", [order(1, 8), order(2, 9)])
    put(tmp_path / "a", "inventory/2026/05/09/m.json", [{"product_id": "p", "stock": 3, "unit_cost": 2, "updated_at": "2026-05-08T00:00:00Z"}])
    folder_build.land_and_update(spark, str(tmp_path / "a"), root, runs[0])
    folder_build.land_and_update(spark, str(tmp_path / "a"), once, runs[0])
    put(tmp_path / "a", "orders/2026/05/10/m.json", [order(2, 9, 7), order(3, 9, status="shipped")], at=1)
    put(tmp_path / "a", "inventory/2026/05/10/m.json", [{"product_id": "p", "stock": 4, "unit_cost": 2, "updated_at": "2026-05-09T00:00:00Z"}], at=1)
    folder_build.land_and_update(spark, str(tmp_path / "a"), root, runs[1])
    put(tmp_path / "a", "orders/2026/05/10/b.json", [order(3, 9, 8), order(4, 9, customer="c2")], at=2)
    put(tmp_path / "a", "inventory/2026/05/10/z.json", [{"product_id": "p", "stock": 5, "unit_cost": 2, "updated_at": "2026-05-10T00:00:00Z"}], at=2)
    second = folder_build.land_and_update(spark, str(tmp_path / "a"), root, runs[1])
    expected = folder_build.land_and_update(spark, str(tmp_path / "a"), once, runs[1])
    for name, rows in expected.items():
        assert bag(second[name]) == bag(rows), name
    assert {r.source_file_name for r in second["hub_order"].where("order_id = '3'").collect()} == {"orders/2026/05/10/b.json"}
    assert second["inventory_snapshot"].count() == 2
