import numpy as np
import pytest

from oracle import assert_same_rows
from xrayflow.operators import features as FT
from xrayflow.plans import feature_maps as M

CASES = [(M.global_avg_pool, M.GLOBAL_AVG_POOL_SQL), (M.activation_maps, M.ACTIVATION_MAPS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def test_fixed_activation_map(spark):
    maps = spark.createDataFrame([(1, "a", 0, 1, 2, 2, [1.0, 2.0, 3.0, 4.0]),
                                  (2, "b", 0, 1, 2, 2, [0.0, 0.0, 0.0, 0.0]),
                                  (3, "c", 0, 1, 2, 2, [1.0, 2.0, 3.0])],
                                 "map_id long, image_path string, class_id long, height int, width int, "
                                 "channels int, activations array<float>")
    weights = spark.createDataFrame([(0, [1.0, 0.5])], "class_id long, weights array<float>")
    got = {r.map_id: r.cam for r in FT.activation_maps(maps, weights).collect()}
    assert got[1] == pytest.approx([0.4, 1.0])
    assert got[2] is None
    assert 3 not in got
    pooled = {r.map_id: r.pooled for r in FT.global_avg_pool(maps).collect()}
    assert pooled[1] == pytest.approx(np.array([[1, 2], [3, 4]]).mean(axis=0).tolist())
