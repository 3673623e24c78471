import numpy as np

from threatscope.llm.whitening import whiten


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    data = np.floor(rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) * 64).astype(int) + 1_000_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    # Copies weigh nothing; rows without a full array take no part.
    rows += [(1000 + i, data[0].tolist(), "x") for i in range(200)]
    rows += [(2000, None, "x"), (2001, [], "x"), (2002, [1, 2], "x"), (None, data[1].tolist(), None)]
    frame = spark.createDataFrame(rows, "vec_id long, x array<long>, row string").repartition(4)
    found = whiten(frame, components=3).toPandas()
    assert len(found) == 3 * 501 and list(found.columns[:3]) == ["vec_id", "x", "row"]
    distinct = np.unique(data, axis=0)
    n = len(distinct)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for k in range(3):
        mine = found[(found.component == k + 1) & (found.vec_id < 300)].sort_values("vec_id")
        wanted = (data - distinct.mean(axis=0)) @ directions[:, -1 - k] / np.sqrt(variances[-1 - k])
        sign = np.sign(wanted @ mine.whitened.to_numpy())
        assert np.abs(mine.whitened.to_numpy() - sign * wanted).max() < 1e-9
        assert abs(mine.explained.iloc[0] - variances[-1 - k] / variances.sum()) < 1e-12
        assert mine.deviation.tolist() == ((n * data - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, x array<long>")
    rows = whiten(same).collect()
    assert len(rows) == 4
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in rows} == {(1, 0, None, None)}
    assert whiten(same.limit(0)).count() == 0
    # One direction holds all variance.
    line = spark.createDataFrame([(i, [i, i]) for i in range(5)], "id long, x array<long>")
    assert {(r.component, r.whitened is None) for r in whiten(line).collect()} == {(1, False), (2, True)}
