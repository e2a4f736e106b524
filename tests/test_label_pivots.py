"""Label pivots: fixed keys with greatest file name winning, dynamic keys, and string maxima."""

from caderno.operators import health as H

SCHEMA = "subject_id BIGINT, nome_arquivo STRING, data_referencia STRING, tipo STRING, valor STRING"
ROWS = [
    (1, "2024-01-01.1.md", "2024-01-01", "peso", "10"),
    (1, "2024-01-01.2.md", "2024-01-01", "peso", "9"),
    (1, "2024-01-01.1.md", "2024-01-01", "gordura corporal", "20"),
    (1, "2024-01-01.2.md", "2024-01-01", "satisfacao", ""),
    (2, "rascunho.md", "rascunho", "livro", "x"),
]


def test_fixed_keys_greatest_file_wins(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.subject_id, r.data_referencia): r for r in H.pivot_attributes(df).collect()}
    assert set(got) == {(1, "2024-01-01"), (2, "rascunho")}
    r = got[(1, "2024-01-01")]
    assert (r.peso, r.satisfacao, r.sono, r.humor) == ("9", "", None, None)
    assert got[(2, "rascunho")].peso is None


def test_dynamic_keys_follow_the_data(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = H.pivot_attributes(df, keys=None)
    assert set(out.columns) == {"subject_id", "data_referencia", "peso", "gordura corporal", "satisfacao", "livro"}
    r = out.filter("subject_id = 1").first()
    assert r["gordura corporal"] == "20" and r["peso"] == "9"


def test_silver_uses_string_maximum(spark):
    rows = ROWS + [(1, "2024-01-01.3.md", "2024-01-01", "peso", "80,0")]
    got = {r.subject_id: r for r in H.silver_attributes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].peso == "9" and got[1].satisfacao == ""
    assert got[2].peso is None
