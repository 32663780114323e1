"""Tests for file ingestion. All file contents, including the malformed records, are synthetic."""

import csv
import gzip
import io
import json
import os
import random
from datetime import UTC, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from filmstrata.jobs.alerts import fired_alerts
from filmstrata.jobs.dead_letters import Queues
from filmstrata.sources.exports import read_table
from filmstrata.sources.routing import ROUTES, route_files
from filmstrata.streaming import ingestion
from filmstrata.streaming.ingestion import FileLoader
from tests.support import (
    NOW,
    data_folder,
    failing_write,
    sort_rows,
    settings,
    staged,
    collect_sorted,
)

VALID_CSV = "user,movie,rating,time\n1,10,4.0,5\n2,10,3.55,6\n\n3,11\n"
PARTLY_INVALID_CSV = 'user,movie,rating,time\r\n4,10,4.0,5,"extra\nfield"\r\n\r\n5,ten,"10.0",6\r\n6,10,2.0,x\r\n7,10,1.0,7'


@pytest.fixture
def loader(warehouse):
    return FileLoader(warehouse, lambda: NOW)


def write_inbox_file(inbox: Path, path: str, text: str) -> None:
    file = inbox / path
    file.parent.mkdir(parents=True, exist_ok=True)
    temp_file = file.with_name("draft.part")
    temp_file.write_bytes(
        gzip.compress(text.encode()) if path.endswith(".gz") else text.encode()
    )
    os.utime(temp_file, (NOW.replace(tzinfo=UTC).timestamp(),) * 2)
    temp_file.rename(file)


def raters(warehouse):
    return [
        user_id
        for (user_id,) in collect_sorted(warehouse.bronze()["ml_ratings"], "user_id")
    ]


def test_routing_matches_full_names_and_uses_first_match(spark):
    expected = {
        "ml/a/genome-tags.csv": "ml_genome_tags",
        "ml/a/ratings.csv.tmp": None,
        "ml/a/Movies.CSV": None,
        "metadata/a/ratings.csv": "kaggle_ratings",
        "metadata/a/ratings_small.csv": None,
        "metadata/credits/keywords.csv": "keywords",
        "metadata/a/credits_movies_metadata.csv": "movies_metadata",
        "titles/a/delta.title.basics.2.tsv.gz": "title_basics",
        "ml_upload/tags/ratings.csv": "ml_tags",
        "elsewhere/a/ratings.csv": None,
    }
    assert (
        dict(
            collect_sorted(
                route_files(staged(spark, dict.fromkeys(expected, ""))),
                "file_path",
                "target_table",
            )
        )
        == expected
    )


def test_invalid_record_fails_feed_file_but_is_skipped_in_upload(
    spark, warehouse, loader
):
    loader.load_staged(
        staged(
            spark,
            {
                "ml/1/ratings.csv": VALID_CSV,
                "ml/2/ratings.csv": PARTLY_INVALID_CSV,
                "ml/3/ratings.csv": "",
                "ml/4/ratings.csv": "only,a,header",
                "ml_upload/ratings/5.csv": PARTLY_INVALID_CSV,
                "ml_upload/ratings/6.csv": "header\nbad\n",
            },
        )
    )
    assert collect_sorted(
        loader.history.read(),
        "file_path",
        "rows_parsed",
        "rows_loaded",
        "error_count",
        "status",
    ) == [
        ("ml/1/ratings.csv", 3, 3, 0, "SUCCESS"),
        ("ml/2/ratings.csv", 4, 0, 2, "FAILED"),
        ("ml/3/ratings.csv", 0, 0, 0, "SUCCESS"),
        ("ml/4/ratings.csv", 0, 0, 0, "SUCCESS"),
        ("ml_upload/ratings/5.csv", 4, 2, 2, "PARTIAL"),
        ("ml_upload/ratings/6.csv", 1, 0, 1, "FAILED"),
    ]
    assert collect_sorted(warehouse.bronze()["ml_ratings"], "user_id", "rating") == [
        (1, Decimal("4.0")),
        (2, Decimal("3.6")),
        (3, None),
        (4, Decimal("4.0")),
        (7, Decimal("1.0")),
    ]
    assert loader.rejected_records.read().count() == 5

    dlq_df = Queues(warehouse).table("INGESTION").read()
    assert collect_sorted(
        dlq_df,
        "dlq_id",
        "file_path",
        "error_record_number",
        "error_column_name",
        "rejected_value",
    ) == [
        (1, "ml/2/ratings.csv", 2, "movie_id", "ten"),
        (2, "ml_upload/ratings/5.csv", 2, "movie_id", "ten"),
        (3, "ml_upload/ratings/6.csv", 1, "user_id", "bad"),
    ]
    assert set(
        collect_sorted(
            dlq_df, "failure_timestamp", "attempts", "reprocessed", "error_code"
        )
    ) == {(NOW, 0, False, "E_CONVERT")}
    assert dlq_df.where("reason IS NULL").isEmpty()
    record = json.loads(dlq_df.where("dlq_id = 1").first().rejected_record)
    assert record == {
        "user_id": "5",
        "movie_id": "ten",
        "rating": "10.0",
        "rating_timestamp": "6",
    }
    assert collect_sorted(fired_alerts(warehouse).read(), "alert", "observed") == [
        ("load_failure", 2.0)
    ]


def test_alert_ignores_old_failures_and_partial_loads(spark, warehouse, loader):
    loader.load_staged(
        staged(
            spark, {"ml/1/ratings.csv": PARTLY_INVALID_CSV}, NOW - timedelta(minutes=61)
        )
    )
    loader.load_staged(staged(spark, {"ml_upload/ratings/1.csv": PARTLY_INVALID_CSV}))
    assert fired_alerts(warehouse).read().isEmpty()


def test_parses_quoted_fields_and_null_markers(spark, warehouse, loader):
    text = 'id,title,genres\n1,"a, ""b""\r\nc\\", x \r\n2,"NULL","\\N"\n3,"",null\n,,\n'
    loader.load_staged(staged(spark, {"ml/1/movies.csv": text}))
    assert collect_sorted(
        warehouse.bronze()["ml_movies"], "movie_id", "title", "genres"
    ) == [
        (None, None, None),
        (1, 'a, "b"\r\nc\\', " x "),
        (2, None, None),
        (3, None, "null"),
    ]


def test_tsv_treats_quotes_as_literals(spark, warehouse, loader):
    loader.load_staged(
        staged(
            spark,
            {
                "titles/1/title.crew.tsv.gz": 'a\tb\tc\ntt1\t"open\t\\N\ntt2\tclosed"\ta\\\n'
            },
        )
    )
    assert collect_sorted(
        warehouse.bronze()["title_crew"], "tconst", "directors", "writers"
    ) == [
        ("tt1", '"open', None),
        ("tt2", 'closed"', "a\\"),
    ]
    (landed_file,) = Path(warehouse.root, "landing").rglob("*.gz")
    assert gzip.decompress(landed_file.read_bytes()).startswith(b"a\tb\tc\n")


@pytest.mark.parametrize(
    ("folder", "table"),
    [
        ("titles_upload/name_basics", "name_basics"),
        ("catalog_upload/shows", "show_catalog"),
    ],
)
def test_random_records_round_trip(spark, warehouse, loader, folder, table):
    rng = random.Random(0)
    is_tsv = table == "name_basics"
    alphabet = [
        "a",
        "é",
        "😀",
        " ",
        '"',
        ",",
        "\\",
        "#",
        *([] if is_tsv else ["\n", "\r\n", "\t"]),
    ]
    files, expected = {}, []
    for file_index, size in enumerate([30_000, *[3] * 200]):
        records = [
            ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(4)]
            for _ in range(size)
        ]
        buffer = io.StringIO()
        dialect = (
            {"delimiter": "\t", "quoting": csv.QUOTE_NONE, "quotechar": None}
            if is_tsv
            else {}
        )
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), **dialect
        ).writerows([["header"], *records])
        files[f"{folder}/{file_index}.gz"] = buffer.getvalue()
        expected += [tuple(field or None for field in record) for record in records]
    loader.load_staged(staged(spark, files))
    loaded_df = warehouse.bronze()[table]
    assert collect_sorted(loaded_df, *loaded_df.columns[:4]) == sort_rows(expected)


def test_deduplicates_files_by_path_not_content(spark, warehouse, loader):
    loader.load_staged(staged(spark, {"ml/1/ratings.csv": VALID_CSV}))
    for _ in range(2):
        FileLoader(warehouse).load_staged(
            staged(
                spark, {"ml/1/ratings.csv": VALID_CSV, "ml/2/ratings.csv": VALID_CSV}
            )
        )
    assert raters(warehouse) == [1, 1, 2, 2, 3, 3]
    assert loader.history.read().count() == 2


@pytest.mark.parametrize(
    "broken",
    ["bronze/ml_tags", "ops/rejected_records", "dlq/ingestion", "ops/load_history"],
)
def test_load_resumes_after_write_failure_without_loss_or_duplicates(
    spark, warehouse, loader, broken
):
    files_df = staged(
        spark,
        {
            "ml/1/ratings.csv": VALID_CSV,
            "ml/1/tags.csv": "h\n1,2,fun,3",
            "ml_upload/ratings/1.csv": PARTLY_INVALID_CSV,
        },
    )
    with failing_write(broken), pytest.raises(StreamingQueryException):
        loader.load_staged(files_df)
    FileLoader(warehouse).load_staged(files_df)
    assert raters(warehouse) == [1, 2, 3, 4, 7]
    assert warehouse.bronze()["ml_tags"].count() == 1
    assert loader.history.read().count() == 3
    assert loader.rejected_records.read().count() == 2
    assert Queues(warehouse).read().count() == 1


def test_clear_removes_only_files_landed_by_same_call(spark, warehouse, loader):
    loader.load_staged(staged(spark, {"ml_upload/ratings/kept.csv": VALID_CSV}))
    loader.load_staged(
        staged(spark, {"ml_upload/ratings/cleared.csv": PARTLY_INVALID_CSV}), clear=True
    )
    assert [
        file.read_text() for file in Path(warehouse.root, "landing").rglob("*.txt")
    ] == [VALID_CSV]
    assert raters(warehouse) == [1, 2, 3, 4, 7]


def test_staged_file_batches_contain_whole_directories(spark, warehouse):
    texts = {
        f"ml_upload/ratings/{file_index}.csv": VALID_CSV for file_index in range(200)
    }
    with mock.patch.object(
        ingestion, "store_lines", wraps=ingestion.store_lines
    ) as store_lines_spy:
        FileLoader(warehouse, lambda: NOW, files_per_batch=100).load_staged(
            staged(spark, texts).coalesce(1)
        )
    assert store_lines_spy.call_count == 2
    for call in store_lines_spy.call_args_list:
        files = {
            Path(location.removeprefix("file:"))
            for location in call.args[1]["ml_ratings"]
        }
        assert files == {
            file
            for folder in {file.parent for file in files}
            for file in folder.iterdir()
        }
    assert raters(warehouse) == sorted([1, 2, 3] * 200)


def test_watch_loads_files_once_across_restarts_and_small_batches(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "in box"
    paths = [
        "ml/day=1/ratings.csv",
        "ml/a b+c%20[é]/ratings.csv",
        "ml_upload/ratings/{x}.csv.gz",
    ]
    for path in paths[:2]:
        write_inbox_file(inbox, path, VALID_CSV)
    write_inbox_file(inbox, "ml/day=1/notes.txt", "no table takes this")
    FileLoader(warehouse, files_per_batch=1).watch(str(inbox)).awaitTermination()
    write_inbox_file(inbox, paths[2], PARTLY_INVALID_CSV)
    FileLoader(warehouse).watch(str(inbox)).awaitTermination()
    FileLoader(warehouse).watch(
        str(inbox), name="after_losing_the_checkpoint"
    ).awaitTermination()
    assert raters(warehouse) == [1, 1, 2, 2, 3, 3, 4, 7]
    assert collect_sorted(FileLoader(warehouse).history.read(), "file_path") == sorted(
        zip(paths)
    )
    assert set(collect_sorted(warehouse.bronze()["ml_ratings"], "loaded_at")) == {
        (NOW,)
    }
    assert all((inbox / path).exists() for path in paths)


def test_unreadable_file_does_not_fail_batch(spark, warehouse, loader, tmp_path):
    inbox = tmp_path / "in box"
    for name in ("good.csv", "gone.csv", "gone.csv.1"):
        write_inbox_file(inbox, f"ml_upload/ratings/{name}", VALID_CSV)
    (inbox / "ml_upload/ratings/plain.csv.gz").write_text(VALID_CSV)
    (inbox / "ml_upload/ratings/cut off.csv.gz").write_bytes(
        gzip.compress(PARTLY_INVALID_CSV.encode() * 5000)[:-200]
    )
    with failing_write("bronze/ml_ratings"), failing_write(
        "dlq/ingestion"
    ), pytest.raises(StreamingQueryException):
        loader.watch(str(inbox)).awaitTermination()
    (inbox / "ml_upload/ratings/gone.csv").unlink()
    loader.watch(str(inbox)).awaitTermination()
    assert raters(warehouse) == [1, 1, 2, 2, 3, 3]
    assert collect_sorted(Queues(warehouse).read(), "file_path", "error_code") == [
        (f"ml_upload/ratings/{name}", "E_UNREADABLE")
        for name in ("cut off.csv.gz", "gone.csv", "plain.csv.gz")
    ]


def test_multiple_corrupt_archives_cause_only_one_retry(warehouse, loader, tmp_path):
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, "ml_upload/ratings/good.csv.gz", VALID_CSV)
    write_inbox_file(inbox, "ml_upload/tags/good.csv", VALID_CSV)
    for file_index in range(20):
        (inbox / f"ml_upload/ratings/{file_index}.csv.gz").write_bytes(
            gzip.compress(PARTLY_INVALID_CSV.encode())[: -1 - 3 * file_index]
        )
    with mock.patch.object(
        ingestion, "store_lines", wraps=ingestion.store_lines
    ) as store_lines_spy:
        loader.watch(str(inbox)).awaitTermination()
    assert [
        sum(map(len, call.args[1].values())) for call in store_lines_spy.call_args_list
    ] == [22, 2]
    assert collect_sorted(loader.history.read().groupBy("status").count()) == [
        ("FAILED", 20),
        ("SUCCESS", 2),
    ]
    assert raters(warehouse) == [1, 2, 3]


def test_watch_loads_empty_and_hidden_files_but_skips_temporary_files(
    warehouse, loader, tmp_path
):
    inbox = tmp_path / "inbox"
    crew_tsv = "header\ntt1\ta\tb\n"
    hidden_paths = [
        "titles/.y.title.crew.tsv.gz",
        "titles/_day/title.crew.tsv",
        "titles/_x.title.crew.tsv",
    ]
    for path in [
        *hidden_paths,
        "titles/title.crew.tsv.part",
        "titles/_temporary/title.crew.tsv",
    ]:
        write_inbox_file(inbox, path, crew_tsv)
    write_inbox_file(inbox, "titles/empty.title.crew.tsv", "")
    loader.watch(str(inbox)).awaitTermination()
    assert collect_sorted(
        loader.history.read(), "file_path", "rows_loaded", "status"
    ) == [
        *((path, 1, "SUCCESS") for path in hidden_paths),
        ("titles/empty.title.crew.tsv", 0, "SUCCESS"),
    ]
    assert warehouse.bronze()["title_crew"].count() == 3


def test_empty_inbox_loads_nothing_and_missing_inbox_raises(loader, tmp_path):
    with pytest.raises(FileNotFoundError):
        loader.watch(str(tmp_path / "inbox"))
    (tmp_path / "inbox").mkdir()
    loader.watch(str(tmp_path / "inbox")).awaitTermination()
    assert loader.history.read().isEmpty()


def test_parses_csv_and_tsv_edge_cases(spark, warehouse, loader):
    loader.load_staged(
        staged(
            spark,
            {
                "ml/1/movies.csv": "\r\nh\r\n1,a,b\r\n",
                "ml/2/movies.csv": 'h\n2,5" tall,"x\ny",6" z',
                "ml/3/movies.csv": f'h\n3,a,b{",extra" * 21_000}\n4,"a",b{",extra" * 21_000}\n',
                "ml/4/movies.csv": '"two\nlines"\n5,"ends in CR\r"\r\n6,"CR\r",\n7,"a\n\n""b""\n","\n"\n',
                "ml/5/movies.csv": 'h\n8,"never closed\n9,a,b\n',
                "titles/title.crew.tsv": f"h\ntt1\t\uffffa\tb\ntt2\tc\td{'\textra' * 21_000}\n \n",
            },
        )
    )
    assert set(collect_sorted(loader.history.read(), "status")) == {("SUCCESS",)}
    assert collect_sorted(
        warehouse.bronze()["ml_movies"], "movie_id", "title", "genres"
    ) == [
        (1, "a", "b"),
        (2, '5" tall', "x\ny"),
        (3, "a", "b"),
        (4, "a", "b"),
        (5, "ends in CR\r", None),
        (6, "CR\r", None),
        (7, 'a\n\n"b"\n', "\n"),
        (8, '"never closed', None),
        (9, "a", "b"),
    ]
    assert collect_sorted(
        warehouse.bronze()["title_crew"], "tconst", "directors", "writers"
    ) == [
        (" ", None, None),
        ("tt1", "\uffffa", "b"),
        ("tt2", "c", "d"),
    ]


def test_random_text_loads_identically_unsplit_split_or_gzipped(
    spark, warehouse, loader
):
    rng = random.Random(1)
    tokens = [
        "1",
        "a",
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\t",
        "\n",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\uffff",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.choice([5, 200]))) for _ in range(40)]

    def load_and_collect(run_name, suffix, split_bytes):
        folders = ("ml_upload/movies", "titles_upload/name_basics")
        files = {
            f"{folder}/{run_name}/{n}.{suffix}": text
            for n, text in enumerate(texts)
            for folder in folders
        }
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            loader.load_staged(staged(spark, files))
        tables = (
            loader.history,
            warehouse.loaded("ml_movies"),
            warehouse.loaded("name_basics"),
        )
        run_dfs = (
            table.read().where(f"file_path LIKE '%/{run_name}/%'") for table in tables
        )
        return [
            collect_sorted(
                df.withColumn("file_path", F.regexp_extract("file_path", "[0-9]+", 0))
            )
            for df in run_dfs
        ]

    unsplit_results = load_and_collect("whole", "txt", "128m")
    assert all(unsplit_results)
    assert (
        unsplit_results
        == load_and_collect("split", "txt", "50")
        == load_and_collect("packed", "gz", "128m")
    )


def test_running_stream_loads_files_as_they_arrive(warehouse, loader, tmp_path):
    write_inbox_file(tmp_path / "inbox", "ml/1/ratings.csv", VALID_CSV)
    stream = loader.watch(str(tmp_path / "inbox"), every="1 second")
    try:
        stream.processAllAvailable()
        write_inbox_file(tmp_path / "inbox", "ml/2/ratings.csv", "h\n9,9,1.0,9")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert raters(warehouse) == [1, 2, 3, 9]


def test_large_files_are_split_even_with_multiline_records(spark, warehouse, loader):
    def make_tags_csv(tag):
        return "header\r\n" + "".join(
            f"{n},{'bad' if n in (700, 900) else 1},{tag},5\r\n" for n in range(1, 1001)
        )

    files = {
        "ml_upload/tags/lines.csv": make_tags_csv('"a,""b"""'),
        "ml_upload/tags/spanning.csv": make_tags_csv('"a\nb"'),
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loader.load_staged(staged(spark, files))
    assert (
        collect_sorted(
            loader.history.read(), "rows_parsed", "rows_loaded", "error_record_number"
        )
        == [(1000, 998, 700)] * 2
    )
    assert collect_sorted(
        warehouse.bronze()["ml_tags"].distinct().groupBy("tag").count()
    ) == [("a\nb", 998), ('a,"b"', 998)]
    later_block_rejects_df = loader.rejected_records.read().where(
        "file_order.block > 0"
    )
    assert set(collect_sorted(later_block_rejects_df, "file_path")) == set(zip(files))


def test_large_file_in_skewed_batch_is_split_across_tasks(spark, warehouse, loader):
    record_count = 10_000
    text = (
        "header\n"
        + "".join(f"{n},1,{'x' * 1000},5\n" for n in range(record_count - 1))
        + "bad\n"
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        loader.load_staged(
            staged(
                spark,
                {
                    "ml_upload/tags/huge.csv": text,
                    "ml_upload/tags/tiny.csv": "header\n1",
                },
            )
        )
    assert collect_sorted(
        loader.history.read(), "rows_loaded", "error_record_number"
    ) == [(1, None), (record_count - 1, record_count)]
    assert loader.rejected_records.read().first().file_order.block > 0


def test_bronze_row_counts_match_load_history(spark, warehouse, loader):
    loader.load_staged(read_table(spark, data_folder("sf0.01"), "staged_files"))
    history_counts = dict(
        collect_sorted(loader.history.read().groupBy("target_table").sum("rows_loaded"))
    )
    assert history_counts.keys() == {route.table for route in ROUTES}
    assert {
        table: warehouse.bronze()[table].count() for table in history_counts
    } == history_counts
