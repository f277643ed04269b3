"""End-to-end CLI tests, from JSON Lines ingestion to purchase advice."""

import pytest

from shelfcast import schemas
from shelfcast.cli import main
from shelfcast.sources.artifacts import load_artifact
from shelfcast.sources.warehouse import Warehouse
from tests.support import make_feed_json, column, make_df, collect_tuples


def test_feed_to_advice_end_to_end(spark, warehouse, tmp_path, capsys):
    def run_job(job, *options, root=warehouse.root):
        main([job, "--warehouse", root, *map(str, options)])

    feed_path = tmp_path / "feed.jsonl"
    requests_path = tmp_path / "requests"
    export_path = tmp_path / "text"
    loans = [
        make_feed_json(f"e{n}", f"2005-04-13T10:{n:02}:00", itemtype="film")
        for n in range(20)
    ]
    feed_path.write_text(
        "\n".join([*loans, make_feed_json("x", "2005-04-14T10:00:00", bibnumber=2)])
    )
    request_rows = [{"request_id": 1, "item_type": "film"}, {"request_id": 2}]
    make_df(spark, schemas.REQUESTS, request_rows).write.parquet(str(requests_path))

    run_job(
        "nightly",
        "--feed",
        feed_path,
        "--feed-format",
        "jsonl",
        "--today",
        "2005-04-15",
    )
    assert "up to date" in capsys.readouterr().out
    run_job("train", "--end", "2005-06-02")
    run_job("advise", "--input", requests_path, "--loan-days", 28)
    assert collect_tuples(warehouse.advice.read(), "request_id", "copies") == [
        (1, 4),
        (2, 1),
    ]

    target_warehouse = Warehouse.temporary(spark)
    run_job("events-export", "--output", export_path)
    run_job("events-import", "--input", export_path, root=target_warehouse.root)
    assert collect_tuples(target_warehouse.events.read()) == collect_tuples(
        warehouse.events.read()
    )


def test_recommendations_topics_and_block_training(spark, warehouse, data_dir):
    export_path = f"{data_dir}/sf0.001"
    requests_path = f"{export_path}/new_titles.parquet"
    n_requests = spark.read.parquet(requests_path).count()

    def run_job(job, *options):
        path_args = (
            "--warehouse",
            warehouse.root,
            "--export",
            export_path,
            "--input",
            requests_path,
        )
        main([job, *path_args, *options])

    run_job("recommend", "--today", "2007-10-01", "--end", "2005-06-02")
    matches = load_artifact(warehouse.matches)
    buying_lists = load_artifact(warehouse.buying_lists)
    assert set(column(matches.entries(), "list_name")) == {"title", "request"}
    assert 0 < buying_lists.shortlist.count() <= buying_lists.acquisitions.count()
    assert (
        warehouse.title_topics.read().count() == 12 * warehouse.catalog.read().count()
    )

    run_job("request-topics")
    assert warehouse.request_topics.read().count() == 12 * n_requests
    assert warehouse.topic_models.numbers() == [1]

    run_job("train-blocks", "--before", "2005-12-01")
    run_job("train-blocks", "--before", "2006-02-01")
    runs = collect_tuples(
        warehouse.block_forecasts.read().groupBy("run_no", "titles_seen").count()
    )
    assert [row[::2] for row in runs] == [(1, n_requests), (2, n_requests)]
    assert 0 < runs[0][1] < runs[1][1]


def test_rejects_date_without_zero_padding(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "mirror-reload",
                "--warehouse",
                str(tmp_path),
                "--feed",
                "any",
                "--day",
                "2007-6-12",
            ]
        )
    assert "--day" in capsys.readouterr().err
