"""Views published anew while they are read."""

import os

import pytest
from threatscope.plans.versions import OpenVersion, ViewPublisher
from threatscope.sources.tables import netlogs


def stored(root):
    return sorted(name for name in os.listdir(root) if name.startswith("version="))


def test_clean_up_spares_versions_in_use(spark, scratch):
    root = f"{scratch}/view"
    publisher = ViewPublisher(spark, root)
    with pytest.raises(FileNotFoundError):
        OpenVersion(spark, root)
    publisher.publish(spark.range(1))
    first, again = OpenVersion(spark, root), OpenVersion(spark, root)
    for n in (2, 3):
        assert publisher.publish(spark.range(n)) == n
    assert publisher.clean_up() == [2]
    assert (first.version, first.rows.count()) == (1, 1)
    first.close()
    assert publisher.clean_up() == []
    again.close()
    assert publisher.clean_up() == [1]
    assert publisher.clean_up() == []
    assert stored(root) == ["version=3"]
    with OpenVersion(spark, root) as newest:
        assert (newest.version, newest.rows.count()) == (3, 3)


def test_an_unfinished_version_is_neither_read_nor_replaced(spark, scratch):
    root = f"{scratch}/view"
    ViewPublisher(spark, root).publish(spark.range(1))
    os.makedirs(f"{root}/version=2")
    with OpenVersion(spark, root) as held:
        assert held.version == 1
    later = ViewPublisher(spark, root)
    assert later.publish(spark.range(3)) == 3
    assert later.clean_up() == []
    assert stored(root) == ["version=1", "version=2", "version=3"]


def test_a_reader_steps_back_from_a_version_being_removed(spark, scratch, monkeypatch):
    """The newest version is replaced and cleaned up just before the reader leaves its lease."""
    root = f"{scratch}/view"
    publisher = ViewPublisher(spark, root)
    publisher.publish(spark.range(1))
    from threatscope.plans import versions

    create = versions._Folder.create

    def late(folder, path):
        if "_readers/1/" in path:
            monkeypatch.setattr(versions._Folder, "create", create)
            publisher.publish(spark.range(2))
            assert publisher.clean_up() == [1]
        create(folder, path)

    monkeypatch.setattr(versions._Folder, "create", late)
    with OpenVersion(spark, root) as held:
        assert (held.version, held.rows.count()) == (2, 2)
