from reelcast.llm.samples import labelled_sample


def test_a_sample_is_bounded_and_the_same_for_any_partitioning(spark):
    rows = [(i, f"text {i}", i % 2) for i in range(50)] + [(None, "no id", 1), (50, "no label", None), (51, None, 1), (7, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")

    def ids(df, most):
        return sorted(r["doc_id"] for r in labelled_sample(df, "quality", "doc_id", most).collect())

    assert ids(docs, 100) == sorted([*range(50), 51, 7])
    assert len(set(ids(docs, 10))) == 10 and ids(docs, 10) == ids(docs.repartition(5), 10)
    assert ids(docs.limit(0), 10) == []
