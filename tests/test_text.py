import pytest

from mutegate.functions.casefold import FOLD_EXCEPTIONS, finish_fold, fold, half_fold
from mutegate.functions.text import count_pieces, dot_pieces, letter_runs, space_pieces


@pytest.mark.parametrize(
    "content,pieces",
    [
        ("a b", ["a", "b"]),
        ("a  b  ", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("", [""]),
        ("   ", []),
        ("x\nKafka", ["x\nKafka"]),
        ("a \n", ["a", "\n"]),
        ("tab\there ", ["tab\there"]),
    ],
)
def test_space_pieces(spark, content, pieces):
    got = spark.createDataFrame([(content,)], "c string").select(space_pieces("c").alias("p")).first().p
    assert got == pieces


@pytest.mark.parametrize(
    "text,pieces",
    [
        ("a. b.", ["a", " b"]),
        ("a...b", ["a", "", "", "b"]),
        ("...", []),
        ("", [""]),
        ("3.5 x.\n", ["3", "5 x", "\n"]),
        ("no stop", ["no stop"]),
    ],
)
def test_dot_pieces(spark, text, pieces):
    got = spark.createDataFrame([(text,)], "t string").select(dot_pieces("t").alias("p")).first().p
    assert got == pieces


def test_letter_runs_split_on_digits_marks_and_punctuation(spark):
    got = spark.createDataFrame([("héllo,wörld3x İı ok🙂ok",)], "t string").select(letter_runs("t").alias("w")).first().w
    assert got == ["héllo", "wörld", "x", "İı", "ok", "ok"]


def test_fold_matches_java_simple_case_mapping(spark):
    """Every defined BMP character folds like Character.toLowerCase(
    Character.toUpperCase(c)) of the running JVM."""
    jchar = spark.sparkContext._jvm.java.lang.Character
    cps = [c for c in range(0x20, 0x10000) if not (0xD800 <= c <= 0xDFFF) and jchar.isDefined(c)]
    df = spark.createDataFrame([(chr(c),) for c in cps], "c string")
    got = [r.f for r in df.select(fold("c").alias("f")).collect()]
    bad = [(hex(c), g) for c, g in zip(cps, got) if g != chr(jchar.toLowerCase(jchar.toUpperCase(c)))]
    assert bad == []


def test_fold_of_words(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("straße",), ("İstanbul",), ("ſ",)], "w string")
    assert [r.f for r in df.select(fold("w").alias("f")).collect()] == ["οδοσ", "straße", "istanbul", "s"]


def test_fold_in_two_steps_equals_the_fold(spark):
    """For every character in the middle, at both ends and alone in a word."""
    chars = [chr(c) for c in range(0x21, 0x2FFF)] + [chr(c) for pair in FOLD_EXCEPTIONS for c in pair] + ["i\u0307", "İ\u0307"]
    df = spark.createDataFrame([(w,) for c in chars for w in (c, f"{c}a", f"a{c}", f"A{c}B")], "w string")
    got = df.select(fold("w").alias("whole"), half_fold(df.w).alias("half")).toArrow().combine_chunks()
    assert finish_fold(got["half"].combine_chunks()).to_pylist() == got["whole"].to_pylist()


def test_count_pieces(spark):
    texts = ["*** a ***", "***, (***)", "", None, "a b", " ***  ", "****"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    assert [r.n for r in df.select(count_pieces("c", "***").alias("n")).collect()] == [2, 0, 0, None, 0, 1, 0]
