import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.brute_force")
