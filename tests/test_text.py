import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hangar.functions import text
from shaping import shape_of


def spark_shape(spark, cases):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, pages array<string>")
    out = df.select("i", text.shape_pages(F.col("pages")).alias("s")).orderBy("i").collect()
    return [(r.s.page_count, r.s.char_count, list(r.s.metadata_lines), r.s.body_text, r.s.full_body_chars)
            for r in out]


TEN = [f"L{i}" for i in range(1, 11)]
#: Pages, and what they give: pages, characters, header lines, body, length of the whole body.
CASES = [
    ([], (0, 0, [], "", 0)),
    ([None, "", "a"], (3, 1, ["a"], "", 0)),
    (["a", " ", "b"], (3, 5, ["a", "b"], "", 0)),
    (["  a  \n\n b ", "c"], (2, 10, ["a", "b", "c"], "", 0)),
    (["a\r\nb\x0cc\x1cd"], (1, 8, ["a", "b", "c", "d"], "", 0)),
    (["\ta\xa0"], (1, 1, ["a"], "", 0)),
    (["\U0001F600\xe9"], (1, 2, ["\U0001F600\xe9"], "", 0)),
    (["\n".join(TEN)], (1, 30, TEN, "", 0)),
    (["\n".join([*TEN, "L11", "L12"])], (1, 38, TEN, "L11\nL12", 7)),
    (["\n".join(TEN), "x" * 150_001], (2, 150_032, TEN, "x" * 150_000, 150_001)),
]


def test_shaping_edge_cases(spark):
    assert spark_shape(spark, [pages for pages, _ in CASES]) == [shape for _, shape in CASES]
    assert [shape_of(pages) for pages, _ in CASES] == [shape for _, shape in CASES]


ALPHABET = string.ascii_letters[:6] + " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u2028\u2029\u3000\u2009\xe9"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), max_size=4))
def test_shaping_of_any_pages(spark, pages):
    assert spark_shape(spark, [pages]) == [shape_of(pages)]


def test_report_id_from_path(spark):
    cases = {"R1_a_b.pdf": "R1", "R1.pdf": "R1.pdf", "a/R1_x.pdf": "a/R1", "_a.pdf": None,
             "R2 b+c.PDF": "R2 b+c.PDF"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.r for r in df.select("p", text.report_id_from_path(F.col("p")).alias("r")).collect()}
    assert got == cases


def test_media_kind(spark):
    cases = {"R1_0.JPG": "image", "R1_1.jpeg": "image", "x.png": "image", "R2_0.MOV": "video",
             "R3_0.mp4": "video", "R4_a.PDF": "pdf", "notes.txt": "other", "noext": "other"}
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: r.k for r in df.select("p", text.media_kind(F.col("p")).alias("k")).collect()}
    assert got == cases
