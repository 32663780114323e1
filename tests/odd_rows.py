"""Generate a small test dataset of edge-case values. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from filmstrata.sources.schemas import BRONZE_FIELDS
from tests.support import NOW

DELIVERY_TIMES = [
    datetime(2023, 11, 6),
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 1, 25),
    datetime(2024, 1, 30, 18),
    NOW,
    NOW + timedelta(hours=1),
]
TITLES = [
    None,
    "",
    "Alpha",
    "ALPHA",
    "alpha ",
    "Émile",
    "émile",
    "Zeta (1999)",
    "～",
    "😀",
    'a "b"\\\n',
]
NUMBERS = [
    None,
    "",
    "0",
    "1",
    "3",
    "8",
    "-5",
    " 7 ",
    "7.0",
    "92.5",
    "-92.5",
    ".5",
    "5.",
    "+2.5e6",
    "1000000",
    "1,500",
    "1.5d",
    "NaN",
    "\t4",
    "4\n",
    "٣",
    "9223372036854775807",
    "9223372036854775808",
    "1e400",
    "2000-01-05",
]
JSON_GENRES = [
    None,
    "",
    "[]",
    "[{'id': 1, 'name': 'Drama'}]",
    "[{'id': 1, 'name': 'Drama'}, {'id': 1, 'name': 'Drama'}]",
    '[{"id": 2, "name": "Music"}, {"id": 3, "name": "Comedy"}]',
    "[{'id': 4}, {'id': 5, 'name': ''}]",
    "[{'id': 6, 'name': ' Action'}, {'id': 7, 'name': null}, {'id': 8, 'name': \"Kid's, too\"}]",
    "[{'id': 1, 'name': 'Drama'}, {'id': 9, 'name': None}]",
    "[{'id': 3, 'name': 'Comedy'}, {'id': 1, 'nam",
    "{'id': 1, 'name': 'Drama'}",
    "[{'id': 6, 'name': 'Action'}] and more",
]
EPOCHS = [
    None,
    0,
    -1,
    -86_401,
    1,
    86_399,
    946_684_799,
    946_684_800,
    1_704_067_199,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
]
FILE_PATHS = {
    "titles/a b/title.basics.tsv.gz": "title_basics",
    "titles/_hidden/.title.basics.title.ratings.bz2": "title_basics",
    "titles/../../title.ratings[1]*.tsv.gz": "title_ratings",
    "titles/x/titleXbasics.tsv.gz": "title_basics",
    "titles/title.basics/name.basics.tsv": "name_basics",
    "metadata/é%20:/movies_metadata_credits.csv": "movies_metadata",
    "metadata/x/credits.csv.gz": "credits",
    "metadata/x/ratings_small.csv": "kaggle_ratings",
    "ml/x/ratings.csv": "ml_ratings",
    "ml/x/ratings.csv/ratings.csv": "ml_ratings",
    "ml/x/genome-scores.csv": "ml_genome_scores",
    "ml/x/links.csv": "ml_links",
    "ml_upload/ratings/x.csv": "ml_ratings",
    "ml_upload/misc/ratings.csv": "ml_ratings",
    "titles_upload/title_ratings/x.tsv.gz": "title_ratings",
    "catalog_upload/shows/x/y.csv": "show_catalog",
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        choices = {"loaded_at": DELIVERY_TIMES, **choices}
        records = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return records + rng.sample(records, count // 8)

    tconsts = [None, "TT1", "tt1 ", "tt", *(f"tt{n:07d}" for n in range(1, 17))]
    nconsts = [None, *["nm1"] * 4, *(f"nm{n}" for n in range(2, 12))]
    movie_ids = [None, 99, *[1] * 4, *range(2, 7)]
    user_ids = [None, 0, -1, 2**40, *range(1, 15)]
    intervals = [
        timedelta(minutes=minutes) for minutes in (-5, 0, 15, 30, 60, 720, 1440, 10_080)
    ]
    timestamps = [
        NOW - interval - timedelta(seconds=offset)
        for interval in intervals
        for offset in (0, 1.1, -1.1)
    ]
    log_rows = generate_rows(
        90,
        task_name=[f"task{n}" for n in range(14)],
        task_type=[None, "ORCHESTRATOR", "orchestrator", "BATCH", "CDC"],
        target_table=[None, "gold.movie_popularity"],
        status=[None, "RUNNING", "RUNNING", "SUCCESS", "FAILED"],
        execution_start=[None, *timestamps],
        execution_end=[None, *timestamps],
        duration_seconds=[None, 0, 300, 301, 600, 601],
        warehouse_name=[None, "pool_main", "Pool_main"],
        credits_used=[None, 0.1, 0.7],
        predecessors=[
            None,
            [],
            [None],
            *[[]] * 20,
            *([f"task{n}", "gone"] for n in range(14)),
        ],
    )
    dead_letter_rows = generate_rows(
        90,
        category=["INGESTION", "CDC", "CDC", "DATA_QUALITY", "OTHER"],
        source_name=[None, "ml"],
        target_table=[None, "ml_ratings", "ml_ratings", "ml_tags"],
        reason=[None, "went\nwrong"],
        failure_timestamp=timestamps,
        attempts=[None, 0, 2, 3],
        max_retries=[None, 1, 3, 3],
        reprocessed=[False, False, True],
        reprocessed_at=[None, NOW],
    )
    return {
        "title_basics": generate_rows(
            70,
            tconst=tconsts,
            titletype=[None, "Movie", "short", *["movie"] * 7],
            primarytitle=TITLES,
            originaltitle=TITLES,
            startyear=[None, 1874, 2000, 2023, 2205],
            runtimeminutes=[None, 90],
            genres=[
                None,
                "",
                "Drama",
                "Musical, Comedy",
                "Drama,,Drama",
                "Action,Music",
            ],
            loaded_at=[
                *DELIVERY_TIMES,
                *(datetime(2023, 12, day) for day in range(1, 9)),
            ],
        ),
        "title_ratings": generate_rows(
            50,
            tconst=tconsts,
            averagerating=[None, 0.9, 1, 6.5, 7.2, 10, 10.1],
            numvotes=[None, -1, 99, 100, 999, 1000, 1000, 5000, 2**62],
        ),
        "title_principals": generate_rows(
            220,
            tconst=tconsts,
            nconst=nconsts,
            category=[None, "Actor", "writer", "actor", "actor", "actress", "director"],
            job=[None, "x"],
        ),
        "name_basics": generate_rows(28, nconst=nconsts, primaryname=TITLES),
        "movies_metadata": generate_rows(
            220,
            id=[*NUMBERS, *map(str, range(10, 40))],
            title=TITLES,
            budget=[*NUMBERS, *["1000000", "800", "40"] * 6],
            revenue=[*NUMBERS, *["2500050", "801", "3"] * 6],
            popularity=[None, "3e-06", "1.5d", "2.25", "Infinity"],
            vote_average=[None, " 8.3", "7,5", "1.005", "6.125", "0"],
            vote_count=NUMBERS[:14],
            runtime=NUMBERS,
            genres=JSON_GENRES,
            imdb_id=tconsts,
            release_date=[
                None,
                "1995",
                "1949-12-31",
                "1980-1-1",
                " 2023-12-31 ",
                "2023-02-29",
                "2000-02-29",
                "2030-01-01",
                "2000-01-05T10:00",
                "0000-01-01",
            ],
        ),
        "show_catalog": generate_rows(
            60,
            show_id=[None, "s1", "S1", "s2"],
            type=[None, "Movie", "movie", "TV Show"],
            title=TITLES,
            country=[None, "", "France, Peru,", "Peru,Peru", " peru\t", "～,😀"],
            date_added=[
                None,
                "September 5, 2021",
                " MAY 05, 2009 ",
                "Sep 5, 2021",
                "February 30, 2020",
                "2021-09-05",
                "May 5,2021",
                "Maybe 5, 2021",
            ],
            release_year=NUMBERS,
            rating=[None, "", " PG", "74 min"],
            listed_in=[None, "Dramas, Comedies", ","],
        ),
        "ml_movies": generate_rows(
            14,
            movie_id=[None, *range(1, 7)],
            title=TITLES[:5],
            genres=[None, "", "Music", "Musical| Drama", "Drama||Drama"],
        ),
        "ml_ratings": generate_rows(
            900,
            user_id=user_ids,
            movie_id=movie_ids,
            rating=[None, 0, 0.5, 3.3, 4, 5, 5, 9.9],
            rating_timestamp=EPOCHS,
        ),
        "ml_tags": generate_rows(
            80,
            user_id=user_ids,
            movie_id=movie_ids,
            tag=TITLES,
            tag_timestamp=[*EPOCHS, -(2**63)],
        ),
        "staged_files": [
            _make_staged_file(rng, path, table, batch_index)
            for path, table in FILE_PATHS.items()
            for batch_index in range(4)
        ],
        "execution_log": [
            {**row, "execution_id": row_id} for row_id, row in enumerate(log_rows)
        ],
        "dead_letters": [
            {**row, "dlq_id": row_id} for row_id, row in enumerate(dead_letter_rows)
        ],
    }


def _make_staged_file(
    rng: random.Random, path: str, table: str, batch_index: int
) -> dict:
    is_tsv = path.startswith("titles")
    string_values = [
        "movie",
        "tt0000002",
        " x ",
        "12",
        "May 5, 2021",
        "\\",
        "#",
        '"',
        'say "hi"',
        "a,b",
        "é😀",
        "null",
    ]
    string_values += [] if is_tsv else ["two\nlines", "two\r\n\r\nlines", "tab\t"]
    numeric_values = ["1", "2", " 3 ", "3.55", "+4e0", ".5"] + (
        ["x", " ", "9.95", "1e30"] if batch_index % 2 else []
    )

    def generate_field(data_type: str) -> str:
        text = rng.choice(
            [
                "",
                "NULL",
                "\\N",
                *(string_values if data_type == "string" else numeric_values),
            ]
        )
        needs_quotes = (
            any(character in text for character in ',"\n') or rng.random() < 0.2
        )
        return (
            '"' + text.replace('"', '""') + '"' if needs_quotes and not is_tsv else text
        )

    def generate_record() -> str:
        data_types = [*BRONZE_FIELDS[table].values(), "string", "string"]
        num_fields = rng.choice(
            [0, 1, len(data_types) - 3, len(data_types), *[len(data_types) - 2] * 6]
        )
        return ("\t" if is_tsv else ",").join(
            map(generate_field, data_types[:num_fields])
        )

    lines = [
        "header",
        *(generate_record() for _ in range(rng.choice([0, 1, 6, 6, 12]))),
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    folder, _, filename = path.rpartition("/")
    return {
        "file_path": f"{folder}/{batch_index}/{filename}" if batch_index else path,
        "stage": path.partition("/")[0],
        "arrived_at": NOW - timedelta(seconds=rng.choice([0, 3600, 3601, 90_000])),
        "file_text": rng.choice(["", text.rstrip("\r\n"), *[text] * 6]),
    }
