import pytest


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test twice: once with broadcast joins allowed, and once as if all tables were too large to broadcast."""
    if request.param == "large":
        request.getfixturevalue("nothing_fits")
