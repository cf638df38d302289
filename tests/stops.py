"""Fault injection that fails a job after a table's rows are written but before they are committed."""

from contextlib import contextmanager

import pytest

from matinee.storage.table import Draft


class Stopped(Exception):
    pass


@contextmanager
def stop_before_commit(table_name: str):
    original_publish = Draft.publish

    def publish_or_fail(draft: Draft):
        if draft.table.spec.name == table_name:
            raise Stopped(table_name)
        return original_publish(draft)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Draft, "publish", publish_or_fail)
        yield
