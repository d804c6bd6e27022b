import pytest

from creditloom.llm import components
from creditloom.operators.tables import broadcast_if_small


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every checkpoint and write, with row-count-based broadcast hints disabled."""
    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(df_class, "checkpoint", lambda df: checkpoint(record_plan(df)))
    monkeypatch.setattr(df_class, "write", property(lambda df: write(record_plan(df))))
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (-1,))
    monkeypatch.setattr(components, "BROADCAST_LINKS", -1)
    return plans
