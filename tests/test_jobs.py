import pytest

from corpusprep.functions.stopwords import SUPPORTED_LANGUAGES, default_stopwords
from corpusprep.jobs import clean_table
from corpusprep.plans.config import RejectedConfigError
from corpusprep.plans.configs import resolve_configs
from corpusprep.plans.words import vocabulary_build


def test_clean_table_keeps_rows_and_columns(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(1, "See http://a.b NOW", 5), (1, "See http://a.b NOW", 5), (2, None, None), (3, " ", 1)]
    spark.createDataFrame(rows, "post_id bigint, body string, n int").write.parquet(source)
    (tmp_path / "c.json").write_text('{"remove_urls": true, "to_lower": true}')
    clean_table(spark, source, target, config_path=str(tmp_path / "c.json"))
    got = spark.read.parquet(target)
    assert got.columns == ["post_id", "body", "n", "clean"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(*r, "see now" if r[0] == 1 else None) for r in rows], key=str)
    clean_table(spark, source, str(tmp_path / "plain"), config_path=str(tmp_path / "missing.json"))
    assert {r["clean"] for r in spark.read.parquet(str(tmp_path / "plain")).collect()} == {"See http://a.b NOW", None}
    with pytest.raises(TypeError):
        clean_table(spark, source, str(tmp_path / "none"), "n")
    with pytest.raises(ValueError):
        clean_table(spark, target, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


def test_clean_table_with_lemmas(spark, tmp_path):
    source, target, lexicon = (str(tmp_path / n) for n in ("in", "out", "lexicon"))
    spark.createDataFrame([(1, "Dogs walked"), (1, "Dogs walked"), (2, "the")], "id int, body string").write.parquet(source)
    spark.createDataFrame([("dog", "dog"), ("walk", "walk")], "form string, lemma string").write.parquet(lexicon)
    (tmp_path / "c.json").write_text('{"lemmatize": true, "to_lower": true}')
    clean_table(spark, source, target, config_path=str(tmp_path / "c.json"), lexicon_path=lexicon)
    assert sorted(r["clean"] or "" for r in spark.read.parquet(target).collect()) == ["", "dog walk", "dog walk"]


def test_rejected_config_writes_nothing(spark, tmp_path):
    (tmp_path / "c.json").write_text("[1]")
    with pytest.raises(RejectedConfigError):
        clean_table(spark, str(tmp_path / "in"), str(tmp_path / "out"), config_path=str(tmp_path / "c.json"))
    assert not (tmp_path / "out").exists()


def test_half_a_surrogate_pair_in_a_configuration(spark):
    text = '{"replace_urls": true, "url_replacement": "x\\ud83d\\u00e9"}'
    rows = resolve_configs(spark.createDataFrame([(1, text)], "config_id bigint, config_json string")).collect()
    assert {r["key"]: r["value"] for r in rows}["url_replacement"] == '"x\\ud83dé"'


def test_stop_words_come_with_the_package():
    assert set(default_stopwords()) == set(SUPPORTED_LANGUAGES)
    assert all(default_stopwords().values())


def test_vocabulary_ids_have_no_gaps_without_exchange_reuse(spark):
    words = spark.range(60_000).selectExpr("id as post_id", "concat('w', id % 30000) as clean")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = [r["word_id"] for r in vocabulary_build(words, min_df=2).select("word_id").collect()]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert sorted(ids) == list(range(30_000))
