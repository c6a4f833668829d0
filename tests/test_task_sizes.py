"""Large tables must stay spread over tasks, whatever their files or shuffled rows weigh."""

from __future__ import annotations

from pyspark.sql import functions as F

from seqtide.functions import text
from seqtide.plans import ordering, scores, tagging, users
from seqtide.plans.ordering import ordered_scan


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_numbering_has_a_fixed_number_of_tasks(spark, capsys):
    rows = spark.range(100).selectExpr("id div 30 as doc", "id as line")
    numbered = ordered_scan(rows, ["doc", "line"], segment_cols=["doc"], rank="place")
    assert "REPARTITION_BY_NUM" in _plan(numbered, capsys)
    assert {(r.line, r.place) for r in numbered.collect()} == {(k, k % 30) for k in range(100)}


def test_more_users_make_more_tasks(spark, small_dir, monkeypatch):
    few = users.users(spark, small_dir)
    monkeypatch.setattr(users, "BYTES_PER_TASK", 500)
    many = users.users(spark, small_dir)
    assert many.rdd.getNumPartitions() > few.rdd.getNumPartitions()
    assert sorted(r.user_id for r in many.collect()) == sorted(r.user_id for r in few.collect())


def test_pooling_never_sorts_tokens_with_their_vectors(spark, tmp_path, capsys):
    vectors = [(k, " ".join([token, *[x] * 100])) for k, (token, x) in enumerate([("a", "1"), ("b", "3")])]
    lines = [(1, k, "train", line) for k, line in enumerate(["a O", "b O", "", "c O", ""])]
    spark.createDataFrame(vectors, "line_no long, line string").write.parquet(f"{tmp_path}/vector_lines.parquet")
    spark.createDataFrame(lines, "doc_id long, line_no long, split string, line string").write.parquet(f"{tmp_path}/tagged_lines.parquet")
    pooled = tagging.sequence_pooling(spark, str(tmp_path))
    assert "ObjectHashAggregate" not in _plan(pooled, capsys)
    assert {(r.sent, r.n_found, r.vector and r.vector[99]) for r in pooled.collect()} == {(0, 2, 2.0), (1, 0, None)}


def test_texts_that_compress_well_make_as_many_tasks(spark, tmp_path, monkeypatch):
    same = spark.range(1000).selectExpr("id as user_id", "repeat('7 8 ', 250) as text", "1 as age", "1 as gender", "'train' as split")
    same.coalesce(1).write.parquet(f"{tmp_path}/user_seqs.parquet")
    monkeypatch.setattr(users, "BYTES_PER_TASK", 10_000)
    assert users.users(spark, str(tmp_path)).rdd.getNumPartitions() == 100


def test_single_submission_file_only_copies_rows(spark, tmp_path, monkeypatch):
    spark.range(3).selectExpr("id as user_id", "1 as predicted_age", "2 as predicted_gender").write.option("header", True).csv(f"{tmp_path}/in")
    written = []
    monkeypatch.setattr(scores, "write_csv", lambda df, out: written.append(df))
    merged = scores.merge_prediction_shards(spark, f"{tmp_path}/in", f"{tmp_path}/out", single_file=True)
    assert sorted(map(tuple, merged.collect())) == [(k, 1, 2) for k in range(3)]
    assert "Window" not in written[0]._jdf.queryExecution().toString()


def test_accents_are_stripped_in_batches_of_bounded_bytes(spark, monkeypatch):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(text, "_lower_strip_udf", F.pandas_udf(lambda s: s.map(lambda _: str(len(s))), "string"))
    long = spark.range(0, 2000, 1, 1).select(F.expr("repeat('é', 5000)").alias("text"))
    rows = text.lower_strip_accents(long, "text", "rows_in_batch").select("rows_in_batch").distinct().collect()
    assert max(int(r[0]) for r in rows) < 1000


def test_small_files_of_many_users_are_not_packed_into_few_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(0, 240, 1, 24).selectExpr("id as user_id", "repeat('7 ', 100) as text", "1 as age", "1 as gender", "'train' as split")
    rows.write.parquet(f"{tmp_path}/user_seqs.parquet")
    monkeypatch.setattr(users, "BYTES_PER_TASK", 1000)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    users.users(spark, str(tmp_path))
    assert users.read_table(spark, str(tmp_path), "user_seqs").rdd.getNumPartitions() == 24


def _tagged_table(spark, folder, files=1):
    lines = spark.range(0, 300, 1, files).selectExpr("id div 100 as doc_id", "id as line_no", "'train' as split", "if(id % 5 = 4, '', if(id = 1, 'a X-', 'a I-X')) as line")
    lines.write.parquet(f"{folder}/tagged_lines.parquet")


def test_small_files_of_many_lines_are_not_packed_into_few_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    _tagged_table(spark, tmp_path, files=24)
    read = lambda: tagging.read_table(spark, str(tmp_path), "tagged_lines")
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert read().rdd.getNumPartitions() < 24
    tagging.sentences(spark, str(tmp_path))
    assert read().rdd.getNumPartitions() == 24


def test_phrases_are_rewritten_in_tasks_counted_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    _tagged_table(spark, tmp_path)
    spark.createDataFrame([(1, "aa", "b")], "entry_no int, source string, target string").write.parquet(f"{tmp_path}/rewrite_pairs.parquet")
    texts = tagging.rewrite_phrases(spark, str(tmp_path))
    assert texts.rdd.getNumPartitions() == 24
    assert [(r.text, r.rewritten) for r in texts.collect()] == [("aaaa", "bb")] * 60


def test_tags_meet_their_neighbours_in_tasks_counted_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    _tagged_table(spark, tmp_path)
    report = {}
    tags = tagging.tag_scheme_iob2(spark, str(tmp_path), report)
    assert tags.rdd.getNumPartitions() == 23
    assert report == {"invalid_sentences": 1}
    assert {(r.doc_id, r.sent, r.pos, r.iob2) for r in tags.collect()} == {
        (d, s, p, "I-X" if p else "B-X") for d in range(3) for s in range(20) for p in range(4) if (d, s) != (0, 0)}


def test_only_vectors_of_tokens_that_occur_reach_the_sentences(spark, tmp_path, monkeypatch):
    vectors = [(k, " ".join([f"t{k}", *[str(k)] * 100])) for k in range(50)]
    spark.createDataFrame(vectors, "line_no long, line string").write.parquet(f"{tmp_path}/vector_lines.parquet")
    lines = [(1, k, "train", line) for k, line in enumerate(["t3 O", "t3 O", "other O", ""])]
    spark.createDataFrame(lines, "doc_id long, line_no long, split string, line string").write.parquet(f"{tmp_path}/tagged_lines.parquet")
    joined = []
    monkeypatch.setattr(tagging, "broadcast_bounded", lambda df: joined.append(df) or df)
    found = tagging.sequence_embedding(spark, str(tmp_path))
    assert {(r.pos, r.token, r.vector and r.vector[99]) for r in found.collect()} == {(0, "t3", 3.0), (1, "t3", 3.0), (2, "other", None)}
    assert [r.token for r in joined[0].collect()] == ["t3"]
