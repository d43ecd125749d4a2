"""Shared test fixtures."""

import pytest

from tests.support import sample_dir, start_session, write_adversarial_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile(tmp_path_factory, sample):
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_copy(sample, folder)
    return str(folder)


@pytest.fixture(scope="module", params=["sample", "hostile"])
def data_dir(request):
    """Parametrize tests over the sample tables and their adversarial copy."""
    return request.getfixturevalue(request.param)
