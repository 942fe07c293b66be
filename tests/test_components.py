"""Connected components of graphs with long paths."""

from ledgerlens.functions import components


def test_long_path_takes_few_steps(spark, monkeypatch):
    written = []

    def counted(df, write=components.checkpointed):
        written.append(df.columns)
        assert len(written) <= 40
        return write(df)

    monkeypatch.setattr(components, "checkpointed", counted)
    edges = [(i, i + 1) for i in range(5, 65)] + [(80, 90), (90, 70)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").coalesce(1))
    expected = {i: 5 for i in range(5, 66)} | dict.fromkeys((70, 80, 90), 70)
    assert {r["node"]: r["component"] for r in found.collect()} == expected
