"""Tests that looking up live versions stays cheap as the version history grows."""

from videolake.storage import paths, versions


def test_live_version_lookup_lists_only_latest_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "_VERSIONS_PER_SHELF", 10)
    folder = versions.VersionedFolder(spark, str(tmp_path))
    for number in range(1, 53):
        with folder.new_version(full=number % 8 == 0, label=str(number)):
            pass
    assert [version.label for version in folder.versions()] == list(
        map(str, range(1, 53))
    )

    listed_paths, list_names = [], paths.list_names
    monkeypatch.setattr(
        paths,
        "list_names",
        lambda spark, path: listed_paths.append(path) or list_names(spark, path),
    )
    assert [version.label for version in folder.live()] == [
        "48",
        "49",
        "50",
        "51",
        "52",
    ]
    assert len(listed_paths) == 3
