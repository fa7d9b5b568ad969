import pytest

from tests.conftest import sample_folder


@pytest.fixture(scope="session")
def samples():
    return str(sample_folder("sf0.01"))
