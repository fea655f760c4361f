from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.registry import discover_feed_jobs
from tallyhouse.sources.schemas import clinic, feed, retail, video
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.tables import LATEST_RATINGS
from tests.support import get_feed_dir


def test_jobs_are_listed_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "unwatched_titles: The titles with no viewing record.\n"
        in capsys.readouterr().out
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in discover_feed_jobs() if f"`{name}`" not in job_docs] == []


def test_job_writes_table_and_exports_result(spark, warehouse, tmp_path):
    output = str(tmp_path / "result")
    path_args = [
        "--source",
        get_feed_dir("sf0.001"),
        "--warehouse",
        warehouse.root,
        "--output",
        output,
    ]
    main(["run", "backfill_product_cost", *path_args, "--output-format", "json"])
    assert spark.read.json(output).count() == warehouse.read(feed.PRODUCTS).count() > 0


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "no_such_job", "--source", "."], "unknown name"),
        (["run", "unsold_products", "--source", "."], "writes no tables"),
        (["build", "retail", "--size", "orders=5"], "unknown name"),
        (["sql", "SELECT * FROM no_such_table"], "cannot be found"),
        (["compact", "doctors"], "holds no tables"),
        (["report", "clinic", "top_medication"], "no committed table"),
        (["stream", "order_totals", "--landing", "."], "needs --source"),
    ],
)
def test_invalid_commands_exit_with_error_message(warehouse, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main([*arguments, "--warehouse", warehouse.root])


def test_csv_files_are_loaded_queried_and_audited(warehouse, tmp_path, capsys):
    # Synthetic data; the second doctor references a department that does not exist.
    content = {
        "departments": "1,내과,2\n",
        "doctors": "1,김하나,1,과장,2020-01-01\n2,이두리,9,,\n",
    }
    for table in clinic.TABLES:
        text = ",".join(table.columns) + "\n" + content.get(table.name, "")
        (tmp_path / f"{table.name}.csv").write_text(text, encoding="utf-8")
    warehouse_args = ["--warehouse", warehouse.root]

    main(["load", "clinic", "--source", str(tmp_path), *warehouse_args])
    main(["report", "clinic", "unbooked_doctors", *warehouse_args])
    assert "이두리" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT doctor_name || dept_name FROM doctors JOIN departments USING (dept_id)",
            *warehouse_args,
        ]
    )
    assert "김하나내과" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="parents are missing"):
        main(["audit", "clinic", *warehouse_args])


def test_append_diff_dump_truncate_and_drop_table(spark, frame, tmp_path, capsys):
    batch_dir, old_root, new_root, dump_dir = (
        str(tmp_path / name) for name in ("batch", "old", "new", "scripts")
    )
    frame("genre_name string, genre_id string", ("noir", "7")).write.parquet(batch_dir)
    for root in (old_root, new_root):
        Warehouse(spark, root).create(video.GENRES)
    main(["append", "genres", "--source", batch_dir, "--warehouse", new_root])
    with pytest.raises(SystemExit, match="duplicate_key"):
        main(["append", "genres", "--source", batch_dir, "--warehouse", new_root])
    main(["compact", "genres", "--warehouse", new_root])
    main(["diff", "genres", "--old", old_root, "--warehouse", new_root])
    assert "|7|noir|0|1|" in capsys.readouterr().out.replace(" ", "")
    main(["diff", "genres", "--by-key", "--old", old_root, "--warehouse", new_root])
    assert "|7|added|NULL|" in capsys.readouterr().out.replace(" ", "")

    main(["dump", "--warehouse", new_root, "--target", dump_dir])
    assert any(
        "(7,'noir');" in path.read_text()
        for path in Path(dump_dir, "genres").glob("*.sql")
    )
    main(["truncate", "genres", "--warehouse", new_root])
    assert Warehouse(spark, new_root).read(video.GENRES).count() == 0
    main(["drop", "genres", "--warehouse", new_root])
    main(["superseded", "--warehouse", new_root])
    assert Warehouse(spark, new_root).tables() == {} and capsys.readouterr().out == ""


def test_dataset_is_built_at_requested_size(warehouse):
    sizes = [
        "sales=50",
        "members=5",
        "stores=2",
        "departments=3",
        "tenants=4",
        "products=30",
        "employees=5",
    ]
    main(["build", "retail", "--warehouse", warehouse.root, "--size", *sizes])
    assert (
        warehouse.read(retail.SALES).count(),
        warehouse.read(retail.FLOORS).count(),
    ) == (50, 8)


def test_stream_processes_available_data_and_terminates(spark, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    spark.read.parquet(
        f"{get_feed_dir('sf0.001')}/watch_history.parquet"
    ).write.parquet(landing_dir)
    main(
        [
            "stream",
            "latest_ratings",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert warehouse.read(LATEST_RATINGS).count() > 0
