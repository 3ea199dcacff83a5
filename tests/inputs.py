"""Small test datasets. All records, including the corrupted ones, are synthetic."""

import csv
import hashlib
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelkin.schema import MOVIE_COLUMNS, TABLE_SCHEMAS
from tests.support import make_arrow_table, make_df

START = datetime(2025, 3, 1, tzinfo=UTC)
HEADER = ",".join(MOVIE_COLUMNS)
STOP_WORDS = ["a", "am", "and", "don't", "in", "s", "the"]


def make_movie(
    movie_id, name=None, description=None, genre=None, theme=None, **cells
) -> dict:
    """Return a movie record with all 13 fields as strings; omitted fields are null."""
    cells |= dict(
        id=movie_id, name=name, description=description, genre=genre, theme=theme
    )
    return {
        name: None if cells.get(name) is None else str(cells[name])
        for name in MOVIE_COLUMNS
    }


SEVEN_MOVIES = [
    make_movie(1, "Alpha", "The robot fights a robot.", "Action", "Space"),
    make_movie(2, "Beta", "Robot in love", "Action, Drama", "Space"),
    make_movie(3, "Gamma", "Love, love and war", "Drama"),
    make_movie(4, "Delta"),
    make_movie(5, "Alpha", "Amélie's war", "Drama"),
    make_movie(6, "Omega", "Unique words", "Western", "Dust"),
    make_movie(7, "Twin", "The robot fights a robot.", "Action", "Space"),
]
EDGE_CASE_MOVIES = [
    *SEVEN_MOVIES,
    make_movie(
        " 0012 ",
        "Old name",
        "war robot",
        "Drama",
        rating="3.25",
        poster_filename="a.jpg",
    ),
    make_movie(
        "12.7", "Étoile 🌙", "war\r\nrobot", " drama ,,Drama", "a  b ", rating="4.35"
    ),
    make_movie(
        "+12.0",
        "Old name",
        "war robot",
        "Drama",
        rating=" 3.250",
        poster_filename="deep.jpg",
    ),
    make_movie(
        -5, 'Say "hi", \\o/', "", "", "", minute="90.7", poster_filename="b c+%.jpg"
    ),
    make_movie(
        2**63 - 1, "NaN", "robot " * 50_000, "Action", minute="1h 30m", rating="NaN"
    ),
    make_movie(2**63, "Too large", "robot", rating="3,5"),
    make_movie("x", "No id", "love war", poster_filename="A.JPG"),
    make_movie(None, "Alpha", "love"),
    make_movie(
        20, None, "Café-au_lait\tlove\u00a0war", date="2020", poster_filename=""
    ),
    make_movie(21, "", "caf au_lait", "ж", "ж", tagline=" ", poster_filename="a.jpg"),
    make_movie(
        22,
        " alpha",
        None,
        "\uff21",
        "🌙",
        rating="-0.0",
        poster_filename="old/deep.jpg",
    ),
    make_movie(23, "\uff21", None, "\uff21", "🌙", rating="1234.56"),
    make_movie(3, None, "Love, love and war", "Drama", ""),
    make_movie(None),
]


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def to_csv_text(movies: Iterable[dict], header: Sequence[str] = MOVIE_COLUMNS) -> str:
    """Serialize movies to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows([header, *(movie.values() for movie in movies)])
    return buffer.getvalue()


def payload(cells: dict) -> bytes:
    """Serialize a movie to JSON as producers do, with an unquoted NaN for each null field."""
    filled = {
        name: float("nan") if value is None else value for name, value in cells.items()
    }
    return json.dumps(filled).encode()


def make_landed_rows(movies: Iterable[dict]) -> list[dict]:
    """Build landed rows in input order, two hours apart, with widely spaced sequence numbers."""
    return [
        {
            "seq": i * 2**31,
            "batch_file": "batch.csv",
            "landed_at": timestamp_at(7200 * i),
            **movie,
        }
        for i, movie in enumerate(movies, 1)
    ]


def make_catalog_rows(movies: Iterable[dict]) -> list[dict]:
    """Build catalog rows from movie records."""
    return [{"row_no": 3 * i, **movie} for i, movie in enumerate(movies, 1)]


def make_file_rows(contents: dict[str, str | bytes]) -> list[tuple]:
    """Build file table rows from a mapping of path to content."""
    return [(path, START, body) for path, body in contents.items()]


def make_object_rows(contents: dict[str, bytes]) -> list[tuple]:
    """Build bucket listing rows from a mapping of object name to content."""
    return [
        (name, len(body), hashlib.md5(body).hexdigest(), START)
        for name, body in contents.items()
    ]


def table(spark: SparkSession, name: str, records: Iterable) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return make_df(spark, records, TABLE_SCHEMAS[name])


def make_landed_df(spark: SparkSession, movies: Iterable[dict]) -> DataFrame:
    """Build a ``landed_rows`` DataFrame from movie records."""
    return table(spark, "landed_rows", make_landed_rows(movies))


def make_themed_movies(count: int, themes: int = 8, seed: int = 0) -> list[dict]:
    """Generate movies whose description, genre and rating depend on one of a few latent themes."""
    rng = random.Random(seed)
    movies = []
    for movie_id in range(count):
        theme = rng.randrange(themes)
        words = [f"t{theme}w{rng.randrange(40)}" for _ in range(12)]
        words += [f"any{rng.randrange(count // 2)}" for _ in range(8)]
        rating = f"{1 + 3 * theme / themes + rng.gauss(0, 0.3):.2f}"
        movies.append(
            make_movie(
                movie_id,
                f"Movie {movie_id}",
                " ".join(words),
                f"G{theme}",
                rating=rating,
            )
        )
    return movies


def make_edge_case_tables(
    movies: Sequence[dict] = tuple(EDGE_CASE_MOVIES),
) -> dict[str, list]:
    """Return all input tables, built from ``movies`` plus edge-case rows."""
    csv_files = {
        "in/batch_20250315_120000.csv": to_csv_text(movies[:9]),
        "in/batch_20250230_120000.csv": f"\n{to_csv_text(movies[9:])}\n\r\n",
        "in/batch_20250315_120200.csv.tmp": to_csv_text(movies[:1]),
        "in/reordered.csv": to_csv_text(movies, MOVIE_COLUMNS[::-1]),
        "in/header.csv": HEADER,
        "in/empty.csv": "",
    }
    if len(movies) > 1:
        csv_files["in/ragged.csv"] = (
            f'{HEADER}\n2,Short\n30,Long,,,"love",,bad{",x" * 9}'
        )
    malformed = [None, b"", b'{"id": 1, "na', b'{"name": "\xff"}', b"[1]", b"7"]
    payloads = [
        *malformed,
        *map(payload, movies),
        payload(movies[0]),
        b'{"extra": [1], "ID": 2}',
    ]
    if len(movies) > 1:
        payloads.append(
            b'{"description": "robot war", "id": 40.5, "rating": 2, "name": null}'
        )
    seconds = [0, 120, 240.000001, 119, 900, 780, 779.999999, 0]
    posters = {
        "a.jpg": b"a",
        "b c+%.jpg": b"new",
        ".hidden.jpg": b"",
        "A.JPG": b"",
        "x/y.jpg": b"",
    }
    objects = {
        "posters/a.jpg": b"a",
        "posters/old/a.jpg": b"",
        "posters/old/deep.jpg": b"d",
    }
    objects |= {"posters/b c+%.jpg": b"old", "Posters/A.JPG": b"", "posters/": b""}
    queries = [
        None,
        "",
        ".",
        "(",
        "alpha",
        "ALPHA",
        "é",
        "^a|a$",
        '"',
        "🌙",
        " ",
        "nothing",
    ]
    titles = [
        "Alpha",
        "Alpha",
        "Twin",
        "Omega",
        "Delta",
        "NaN",
        "alpha",
        "",
        None,
        "No id",
    ]
    return {
        "movie_catalog": make_catalog_rows(
            [*movies[::-1], make_movie(50, "Not landed", "robot love")]
        ),
        "catalog_files": make_file_rows(csv_files),
        "landed_rows": make_landed_rows(movies),
        "batch_files": make_file_rows(csv_files),
        "topic_messages": [
            (5 * n, timestamp_at(seconds[n % 8] + 1000 * (n // 8)), body)
            for n, body in enumerate(payloads)
        ],
        "poster_files": make_file_rows(posters),
        "bucket_objects": make_object_rows(objects),
        "search_requests": 2
        * [(n, None, START, query, n % 3 or None) for n, query in enumerate(queries)],
        "title_requests": 2
        * [(n, n % 3 or None, START, title) for n, title in enumerate(titles)],
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
