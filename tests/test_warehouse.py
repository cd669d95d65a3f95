"""Building the warehouse: every table is built or skipped, and failed checks skip dependants."""

import os
import tempfile

from commerce_marts.plans.warehouse import DEPENDS_ON, build_warehouse


def test_every_table_is_built(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="wh-")
    report = build_warehouse(spark, source, out_dir=out).collect()
    builds = {r.step: r.status for r in report if r.kind == "build"}
    assert set(builds) == set(DEPENDS_ON)
    # Repeated product versions and nameless categories are reported but hold nothing back.
    assert {r.step.split(".")[0] for r in report if r.status == "warned"} == {"dim_product", "dim_taxons"}
    assert set(builds.values()) == {"built"}
    assert os.path.isdir(os.path.join(out, "warehouse", "dim_taxons"))
