"""The processing job: an error in one dataset is reported and leaves the other alone."""

from fundlake.plans.pipelines import DAILY_DATASET, REGISTRY_DATASET, process_raw_zone
from fundlake.sources.raw_zone import RawFiles
from helpers import lines_table

# made-up fund rows for the test
REPORT = "CNPJ_FUNDO;DT_COMPTC;VL_TOTAL;VL_QUOTA;VL_PATRIM_LIQ;CAPTC_DIA;RESG_DIA;NR_COTST\n12345678000190;2024-01-02;1;1;1;0;0;1\n"


def test_registry_without_its_id_column_does_not_stop_the_reports(spark, work):
    registry, report = RawFiles(lines_table(spark, {"cad.csv": "DENOM_SOCIAL\nX\n"})), RawFiles(lines_table(spark, {"inf.csv": REPORT}))
    status = {r.dataset: r for r in process_raw_zone(spark, registry, report, f"{work}/out").collect()}
    broken, fine = status[REGISTRY_DATASET], status[DAILY_DATASET]
    assert not broken.passed and "CNPJ_FUNDO" in broken.error
    assert fine.passed and fine.rows_written == 1
