import pytest
from hypothesis import HealthCheck, settings

# Keep examples deterministic across runs, regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")
