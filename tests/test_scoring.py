import numpy as np
import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.models.network import weighted_sums


@pytest.mark.parametrize("units", [1, 5, 25])
def test_weighted_sums_are_bitwise_identical_across_batch_sizes(units):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(1_001, 39))
    weights = rng.normal(size=(39, units))
    biases = rng.normal(size=units)
    unbatched_sums = np.vstack(
        [weighted_sums(row[None].copy(), weights, biases) for row in rows]
    )
    assert (weighted_sums(rows, weights, biases) == unbatched_sums).all()
    assert unbatched_sums == pytest.approx(rows @ weights + biases)


def test_cli_lists_all_jobs_and_requires_as_of_date(capsys):
    for arguments in (["--help"], ["proxy_income", "--data", "in", "--output", "out"]):
        with pytest.raises(SystemExit):
            cli.parse_arguments(arguments)
    captured = capsys.readouterr()
    assert all(name in captured.out for name in cli.discover_jobs())
    assert "required: --as-of" in captured.err
