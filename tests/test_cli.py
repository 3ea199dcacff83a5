"""Test the CLI end to end, from raw input files to recommendations."""

from pathlib import Path

from reelkin.cli import main
from reelkin.plans.directory import all_queries
from tests.inputs import SEVEN_MOVIES, to_csv_text
from tests.support import rows, sample_dir


def test_end_to_end_from_setup_to_recommendations(spark, tmp_path, capsys):
    root = tmp_path / "root"
    topic = tmp_path / "topic"
    catalog_path = tmp_path / "catalog.csv"
    posters_dir = tmp_path / "bucket" / "posters"
    movies = [
        {**movie, "poster_filename": f"{movie['id']}.jpg"} for movie in SEVEN_MOVIES
    ]
    catalog_path.write_bytes(to_csv_text(movies).encode())
    posters_dir.mkdir(parents=True)
    (posters_dir / "7.jpg").write_bytes(b"picture")

    def run_cli(*args) -> list[list[str]]:
        assert main(list(map(str, args))) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in line.split("|")[1:-1]] for line in lines[1:]]

    row_counts = dict(
        run_cli("setup", root, "--catalog", catalog_path, "--posters", posters_dir)
    )
    assert (row_counts["catalog"], row_counts["posters"], row_counts["items"]) == (
        "7",
        "1",
        "0",
    )
    assert main(["recommend", str(root), "Alpha"]) == 1
    assert "Run training first" in capsys.readouterr().err
    assert [row[2] for row in run_cli("browse", root, "--search", "TA$")] == [
        "Beta",
        "Delta",
    ]

    for _ in range(2):
        run_cli("publish", "--catalog", catalog_path, "--topic", topic)
    run_cli("land", root, "--topic", topic, "--once")
    run_cli("monitor", root, "--topic", topic, "--once")
    latest_event = run_cli("panel", root)[-1]
    assert (latest_event[2], latest_event[5]) == ("Twin", "14")

    run_cli("refresh", root, "--once")
    assert [row[2] for row in run_cli("titles", root)] == sorted(
        movie["name"] for movie in movies
    )
    recommendations = run_cli("recommend", root, "Alpha")
    assert [row[3] for row in recommendations] == [
        "Twin",
        "Beta",
        "Gamma",
        "Delta",
        "Alpha",
    ]
    assert [row[5] for row in recommendations[:2]] == [
        "/movies/posters/7.jpg",
        "placeholder",
    ]

    run_cli("train", root, "--keep-replays")
    (posters_dir / "1.jpg").write_bytes(b"not uploaded yet")
    recommendations = run_cli(
        "recommend", root, "Alpha", "--count", 3, "--bucket", posters_dir.parent
    )
    assert [row[3] for row in recommendations] == ["Twin", "Alpha", "Twin"]
    assert recommendations[1][5] == "/movies/posters/1.jpg"


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []


def test_query_command_writes_all_rows(spark, tmp_path):
    output_path = str(tmp_path / "result")
    data_dir = sample_dir("sf0.01")
    assert main(["--output", output_path, "query", "movie_details", data_dir]) == 0
    catalog_df = spark.read.parquet(f"{data_dir}/movie_catalog.parquet")
    assert rows(spark.read.parquet(output_path), "row_no") == rows(catalog_df, "row_no")
