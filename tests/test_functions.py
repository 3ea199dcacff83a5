"""Tests for column expressions."""

from datetime import UTC, date, datetime

from reelkin.functions import clock, display, numbers, posters, text
from tests.inputs import START, STOP_WORDS, timestamp_at
from tests.support import evaluate_column_function


def test_read_id_truncates_fractions_and_requires_int64_range(spark):
    expected = dict.fromkeys(["12", " 0012 ", "+12.0", "12.7", "0" * 30 + "12"], 12)
    expected |= {"-0.9": 0, f"{2**63 - 1}.9": 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        [str(2**63), "x", "", None, "1e3", "12.", ".5", "\t12", "12\n", "١٢"]
    )
    assert evaluate_column_function(spark, numbers.read_id, expected) == expected


def test_read_decimal_accepts_only_plain_notation(spark):
    expected = {" 3.5 ": 3.5, "-2": -2.0, "007.250": 7.25}
    expected |= dict.fromkeys(
        ["3,5", "NaN", "Infinity", "1h 30m", "1e2", "4d", "", None]
    )
    assert evaluate_column_function(spark, numbers.read_decimal, expected) == expected


def test_formatted_decimals_round_trip_exactly(spark):
    values = [0.0, 3.25, 1e7, 1.2345e-9, -9.87654321e25, 0.1 + 0.2, None]
    formatted = evaluate_column_function(spark, numbers.decimal_text, values, "double")
    assert (
        list(
            evaluate_column_function(
                spark, numbers.read_decimal, formatted.values()
            ).values()
        )
        == values
    )


def test_cell_kind_infers_value_type(spark):
    expected = {None: "missing", "NaN": "missing", " 5 ": "integer", "5.0": "decimal"}
    expected |= {str(2**63): "decimal", " NaN": "text", "1e3": "text"}
    assert evaluate_column_function(spark, numbers.cell_kind, expected) == expected


def test_content_words_preserves_order_and_duplicates(spark):
    expected = {
        "Café-au_lait": ["caf", "au_lait"],
        "THE war, the WAR and 2 loves": ["war", "war", "2", "loves"],
        "Don't": ["don", "t"],
        None: [],
    }
    assert (
        evaluate_column_function(
            spark, lambda col: text.content_words(col, STOP_WORDS), expected
        )
        == expected
    )


def test_empty_stop_word_list_removes_nothing(spark):
    assert evaluate_column_function(
        spark, lambda col: text.content_words(col, []), ["the"]
    ) == {"the": ["the"]}


def test_verbatim_tags_split_on_spaces_only(spark):
    expected = {"Action, Drama": ["Action,", "Drama"], " a  b": ["", "a", "", "b"]}
    expected |= {"a\tb\u00a0c": ["a\tb\u00a0c"], "": [""], None: [""]}
    assert evaluate_column_function(spark, text.verbatim_tags, expected) == expected


def test_genre_labels(spark):
    labels = {" Drama ,,drama,Sci Fi": ["drama", "sci fi"], ",War": ["war"], None: []}
    assert evaluate_column_function(spark, text.genre_labels, labels) == labels
    assert list(evaluate_column_function(spark, text.main_genre, labels).values()) == [
        "drama",
        None,
        None,
    ]


def test_rating_rounding_matches_python_formatting(spark):
    ratings = [hundredths / 100 for hundredths in range(501)] + [1234.56, -0.04]
    expected = {rating: f"{rating:.1f}/5" for rating in ratings} | {None: "N/A"}
    assert (
        evaluate_column_function(spark, display.rating_text, expected, "double")
        == expected
    )


def test_minutes_are_truncated(spark):
    expected = {
        90.7: "90",
        -0.5: "0",
        12345.0: "12345",
        1e20: "1" + "0" * 20,
        None: "N/A",
    }
    assert (
        evaluate_column_function(spark, display.minute_text, expected, "double")
        == expected
    )


def test_windows_include_start_and_exclude_end(spark):
    expected = {
        START: START,
        timestamp_at(119.999999): START,
        timestamp_at(120): timestamp_at(120),
        timestamp_at(-1): timestamp_at(-120),
    }
    assert (
        evaluate_column_function(spark, clock.window_start, expected, "timestamp")
        == expected
    )


def test_dates_and_batch_labels_use_utc(spark):
    timestamp = timestamp_at(86_399)
    assert evaluate_column_function(
        spark, clock.utc_date, [timestamp], "timestamp"
    ) == {timestamp: date(2025, 3, 1)}
    labels = {timestamp: "batch_20250301_235959", None: None}
    assert (
        evaluate_column_function(spark, clock.batch_label, labels, "timestamp")
        == labels
    )


def test_flush_time_requires_exact_filename_pattern_and_valid_timestamp(spark):
    expected = {
        "in/batch_20250315_010203.csv": datetime(2025, 3, 15, 1, 2, 3, tzinfo=UTC)
    }
    expected |= dict.fromkeys(
        ["batch_20250230_000000.csv", "batch_20250315_240000.csv"]
    )
    expected |= dict.fromkeys(
        ["xbatch_20250315_010203.csv", "batch_20250315_010203.csv.tmp"]
    )
    assert evaluate_column_function(spark, clock.flush_time, expected) == expected


def test_poster_basenames_and_urls(spark):
    basenames = {"posters/old/a.jpg": "a.jpg", "a.jpg": "a.jpg", "posters/": ""}
    assert (
        evaluate_column_function(spark, posters.asset_basename, basenames) == basenames
    )
    urls = {"a b%.jpg": "/movies/posters/a b%.jpg", None: "placeholder"}
    assert (
        evaluate_column_function(
            spark, lambda col: posters.poster_url(col, col.isNotNull()), urls
        )
        == urls
    )
