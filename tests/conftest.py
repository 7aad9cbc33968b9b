from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.session import CHECKPOINT_DIR_SETTING, build_session
from tallyhouse.sources import folders
from tests.outages import OutageInjector

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session with a fractional-hour UTC offset, to catch results that depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def outages():
    with pytest.MonkeyPatch.context() as patch:
        injector = OutageInjector(folders.rename)
        patch.setattr(folders, "rename", injector.rename)
        yield injector


@pytest.fixture(scope="module")
def start_checks(request, spark):
    """Yield a function that submits ``check(session, name)`` for each ``name`` value in the module's selected tests.

    A small query leaves most cores idle, so the checks run in a thread pool. Each test then only waits for the
    future keyed by its ``name`` parameter.
    """
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected)
    pool = ThreadPoolExecutor(5)
    yield lambda check: {
        name: pool.submit(check, spark.newSession(), name) for name in names
    }
    pool.shutdown(cancel_futures=True)
