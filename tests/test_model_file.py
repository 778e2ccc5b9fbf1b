import json
from datetime import datetime

import pytest

from vaultweave import AllExcept, Conventions, MetadataError, Stage, read_model
from vaultweave.plans.model_file import model_from_dict


@pytest.mark.parametrize("suffix", [".json", ".yaml"])
@pytest.mark.parametrize("source", [["crm", "customers"], {"crm": "customers"}])
def test_model_file_matches_model_defined_in_code(tmp_path, suffix, source):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    document = {
        "conventions": {"ghost_time": "1970-01-01", "hashdiff_separator": ";"},
        "models": {
            "stg": {
                "kind": "stage",
                "source": source,
                "hashed": {"hk_row": {"excluded": ["at"]}},
            }
        },
    }
    model_path = tmp_path / f"model{suffix}"
    model_path.write_text(json.dumps(document))
    model = read_model(model_path)
    assert model["stg"] == Stage(
        name="stg", source=("crm", "customers"), hashed={"hk_row": AllExcept(["at"])}
    )
    assert model.conventions == Conventions(
        ghost_time=datetime(1970, 1, 1), hashdiff_separator=";"
    )


@pytest.mark.parametrize(
    "document",
    [
        {},
        {"models": {}, "typo": {}},
        {"models": {}, "conventions": {"ghost_key": "00"}},
        {"models": {"x": {"kind": "cube"}}},
        {"models": {"x": {"kind": "stage"}}},
        {"models": {"x": {"kind": "stage", "source": "a", "typo": 1}}},
    ],
)
def test_rejects_invalid_model_definition(document):
    with pytest.raises(MetadataError):
        model_from_dict(document)


@pytest.mark.parametrize(
    "name", ["model.toml", "model.json", "model.yaml", "model.txt"]
)
def test_rejects_missing_or_malformed_model_file(tmp_path, name):
    with pytest.raises(MetadataError):
        read_model(tmp_path / name)
    (tmp_path / name).write_text("[{")
    with pytest.raises(MetadataError):
        read_model(tmp_path / name)
