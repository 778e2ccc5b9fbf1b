"""Test that backfills, rewrites, run withdrawals and erasures neither lose history nor add spurious rows."""

from dataclasses import replace

import pytest

from tests.support import (
    GHOST_KEY,
    GHOST_TIME,
    END_OF_TIME,
    assert_rows_equal,
    to_multiset,
    day,
    make_df,
    md5,
    settings,
)
from tests.test_vault import (
    EFFECTIVITY,
    HUB,
    MODEL,
    SATELLITE,
    STAGE,
    TABLES,
    snapshot_tables,
    crm,
    current,
)
from vaultweave import (
    RUN_TIME,
    DrivingKeySatellite,
    Outcome,
    Stage,
    Vault,
    VaultError,
    VaultModel,
    tuning,
)
from vaultweave.functions import hex_hashes
from vaultweave.jobs.loads.runs import vault_initial_build
from vaultweave.jobs.loads.satellites import sat_first_load
from vaultweave.jobs.steps import STORED_TABLES, iter_daily_runs, create_empty_vault
from vaultweave.plans.current_state import merge_current_state
from vaultweave.plans.maintenance import (
    compact_satellite,
    erase_personal_data,
    rehash_satellite,
)
from vaultweave.sources.keyed_table import KeyedTable

SOURCE_TIME_STAGE = replace(
    STAGE, derived={"dv_source": "!crm", "last_updated": "changed"}
)


def make_timestamped_sources(*rows):
    return {
        "crm": make_df(
            "id bigint, name string, changed timestamp_ntz",
            [(*row[:2], day(row[2])) for row in rows],
        )
    }


@pytest.fixture
def open_vault(spark, tmp_path):
    def make_vault(*models, folder="vault", **vault_settings):
        return Vault(
            spark,
            MODEL.with_models(*models).with_settings(**vault_settings),
            tmp_path / folder,
        )

    return make_vault


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merge_includes_late_rows_and_detects_full_refresh(
    spark, open_vault, tmp_path, broadcast_keys
):
    vault = open_vault(SOURCE_TIME_STAGE, high_water_mark=False)
    state_table = KeyedTable(spark, str(tmp_path / "state"), "hk_x")
    with settings({tuning.MAX_BROADCAST_KEYS.setting: broadcast_keys}):
        vault.load(make_timestamped_sources((1, "a", 1), (2, "b", 8)), day(9))
        merge_current_state(vault, "x_bs", state_table)
        vault.load(
            make_timestamped_sources((1, "late", 2), (2, "b", 8), (3, "late key", 1)),
            day(10),
        )
        merge_current_state(vault, "x_bs", state_table)
        assert_rows_equal(
            state_table.read().select("id", "name"),
            [(1, "late"), (2, "b"), (3, "late key")],
        )
        vault.load(
            make_timestamped_sources((2, "b", 8)),
            day(11),
            only=["x_s"],
            full_refresh=["x_s"],
        )
        merge_current_state(vault, "x_bs", state_table)
    assert_rows_equal(state_table.read(), vault.read("x_bs"))


def test_backfilled_computed_satellite_matches_incremental_history(open_vault):
    stage = replace(
        STAGE,
        name="stg_size",
        source="x_bs",
        derived={"size": "length(name)", "last_updated": RUN_TIME},
    )
    models = stage, replace(SATELLITE, name="size_s", stage="stg_size", payload="size")
    runs = [
        (day(1), crm((1, "a"), (2, "bb"))),
        (day(2), crm((1, "aaa"))),
        (day(3), crm((1, "a"), (3, "c"))),
    ]
    reference_vault = open_vault(*models, folder="unbroken")
    backfilled_vault = open_vault(*models)
    reference_vault.load_series(runs)
    backfilled_vault.load_series(runs, only=TABLES)
    rehash_satellite(backfilled_vault, "x_s")
    backfilled_vault.load_series(runs)
    assert_rows_equal(backfilled_vault.read("size_s"), reference_vault.read("size_s"))
    assert backfilled_vault.read("size_s").count() == 6


def test_rewrites_preserve_all_versions_with_same_timestamp(
    open_vault, either_key_plan
):
    vault = open_vault()
    vault.load(crm(*((1, f"name {i}") for i in range(30))), day(1), only=["x_s"])
    original_rows = to_multiset(vault.read("x_s"))
    rehash_satellite(vault, "x_s")
    compact_satellite(vault, "x_s")
    assert to_multiset(vault.read("x_s")) == original_rows


def test_rehash_preserves_initial_load_without_unique_key(spark, data_root, tmp_path):
    loaded_rows = to_multiset(
        sat_first_load(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    product_satellite = replace(
        SATELLITE, name="product_s", key="hk_product", hashdiff="hd_product_s"
    )
    vault = Vault(
        spark,
        MODEL.with_models(replace(product_satellite, payload=["p_name", "p_price"])),
        tmp_path,
    )
    rehash_satellite(vault, "product_s")
    assert to_multiset(hex_hashes(vault.read("product_s"))) == loaded_rows


@pytest.mark.parametrize("names", ["aba", "bab"])
def test_timestamp_ties_resolve_to_latest_load_after_rewrite(open_vault, names):
    vault = open_vault()
    empty_vault = open_vault(folder="unused")
    vault.load(crm((1, names[0])), day(1))
    for name in names[1:]:
        vault.table("x_s").append(empty_vault.preview("x_s", crm((1, name)), day(1)))
    for rewrite in (compact_satellite, rehash_satellite):
        rewrite(vault, "x_s")
        assert_rows_equal(current(vault), [(1, names[-1])])


def test_daily_run_succeeds_after_initial_build(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    vault_initial_build(spark, data_dir, str(tmp_path))
    vault = create_empty_vault(spark, str(tmp_path))
    (first_time, extracts), (second_time, _), *_, (last_time, _) = iter_daily_runs(
        vault, data_dir, STORED_TABLES
    )
    assert set(
        vault.load(
            extracts, last_time + (second_time - first_time), only=STORED_TABLES
        ).values()
    ) == {Outcome.LOADED}


def test_vault_settings_apply_unless_overridden_by_model(open_vault):
    models = SOURCE_TIME_STAGE, replace(
        SATELLITE, name="strict_s", high_water_mark=True
    )
    sources_with_late_row = make_timestamped_sources((1, "a", 5), (2, "late", 1))
    daily_vault = open_vault(*models)
    daily_vault.load_series(
        [
            (day(6), make_timestamped_sources((1, "a", 5))),
            (day(7), sources_with_late_row),
        ]
    )
    assert_rows_equal(current(daily_vault), [(1, "a")])

    backfilled_vault = open_vault(*models, high_water_mark=False, natural_key=True)
    backfilled_vault.load(sources_with_late_row, day(8))
    assert_rows_equal(
        backfilled_vault.read("x_bs").select("nk_x", "name"),
        [("1", "a"), ("2", "late")],
    )
    assert backfilled_vault.read("strict_s").count() == 2


def test_views_join_tables_with_custom_audit_columns(open_vault):
    stage = replace(
        STAGE, derived={"loaded": RUN_TIME, "system": "!crm", "file": "!crm.csv"}
    )
    run_time_models = (
        replace(model, load_time="LOADED", record_source="system")
        for model in (HUB, EFFECTIVITY)
    )
    vault = open_vault(
        stage,
        *run_time_models,
        replace(SATELLITE, load_time="changed", record_source="file"),
    )
    vault.load_series(
        [
            (day(5), make_timestamped_sources((1, "a", 1), (2, "b", 1))),
            (day(6), make_timestamped_sources((1, "new", 2))),
        ]
    )
    assert_rows_equal(
        vault.read("x_h").select("id", "loaded").where("system = 'System'"),
        [(None, GHOST_TIME)],
    )
    assert vault.read("x_s").columns == ["hk_x", "hd_x", "changed", "file", "name"]
    assert_rows_equal(vault.read("x_bs"), [(md5(1), 1, "new", day(2), "crm.csv")])
    assert_rows_equal(current(vault, as_of=day(5)), [(1, "new"), (2, "b")])


def test_satellite_can_hash_expression_instead_of_column(open_vault):
    vault = open_vault(
        replace(SATELLITE, exclude="name", also_hashed=["length(name)", "!v2"])
    )
    vault.load_series(
        (day(i), crm((1, name))) for i, name in enumerate(["a", "b", "cc"])
    )
    assert_rows_equal(
        rehash_satellite(vault, "x_s").select("name", "is_changed").dropna(),
        [("a", False), ("cc", False)],
    )


@pytest.mark.parametrize("bad", [0, 1, 2])
def test_withdraw_fully_rolls_back_run_after_interrupted_attempt(open_vault, bad):
    runs = [
        (day(0), crm((1, "a"), (2, "b"))),
        (day(1), crm((1, "x"), (3, "c"))),
        (day(2), crm((2, "b"), (3, "c"))),
    ]
    reference_vault = open_vault(folder="without")
    vault = open_vault()
    reference_vault.load_series(runs[:bad] + runs[bad + 1 :])
    vault.load_series(runs)
    interrupted_vault = open_vault()
    interrupted_vault.load_series = lambda *_, **__: None
    interrupted_vault.withdraw(day(bad), runs, only=["x_h"])
    for run_time in (day(bad), day(bad), day(9)):
        vault.withdraw(run_time, runs)
    assert set(vault.load(runs[bad][1], day(bad)).values()) == {Outcome.WITHDRAWN}
    assert snapshot_tables(vault) == snapshot_tables(reference_vault)


def test_withdraw_aborts_if_later_run_cannot_be_replayed(open_vault):
    vault = open_vault()
    vault.load_series([(day(1), crm((1, "a"))), (day(2), crm((2, "b")))], only=["x_h"])
    with pytest.raises(VaultError, match="cannot be done again"):
        vault.withdraw(day(1), [])
    assert vault.read("x_h").count() == 3


def test_erasure_is_idempotent_and_leaves_old_values_only_in_unused_folders(open_vault):
    vault = open_vault(replace(SATELLITE, personal="name"))
    vault.load_series(
        [(day(1), crm((1, "a"), (2, "b"))), (day(2), crm((1, "new"), (2, "b")))],
        only=["x_s"],
    )
    old_folders = [
        f"{vault.folder}/x_s/{load.folder}" for load in vault.table("x_s").loads()
    ]
    for _ in range(2):
        erase_personal_data(vault, "x_s", make_df("hk_x binary", [(md5(1),)] * 2))
    erased_values = md5("^^"), None
    expected = [
        (GHOST_KEY, *erased_values),
        (md5(1), *erased_values),
        (md5(1), *erased_values),
        (md5(2), md5("B"), "b"),
    ]
    assert_rows_equal(vault.read("x_s").select("hk_x", "hd_x", "name"), expected)
    assert vault.table("x_s").unused_folders() == old_folders


def test_driving_key_has_one_active_relationship_and_ignores_stale_changes(
    spark, tmp_path
):
    hashed_columns = {"hk_order": "id", "hk_link": "id, name"}
    stage = Stage(
        name="stg",
        source="crm",
        derived=SOURCE_TIME_STAGE.derived,
        hashed=hashed_columns,
        ghost=False,
    )
    satellite = DrivingKeySatellite(
        name="es", stage="stg", key="hk_link", driving_key="hk_order", tracked_by="seen"
    )
    vault = Vault(
        spark, VaultModel([stage, satellite, satellite.tracker("changed")]), tmp_path
    )
    batches = [
        make_timestamped_sources((1, "a", 1), (1, "a", 5), (2, "a", 1)),
        make_timestamped_sources((1, "outdated", 4), (1, "b", 6), (1, "a", 7)),
    ]
    vault.load_series(
        (day(10 + i), batch) for i, batch in enumerate([*batches, batches[-1]])
    )
    open_rows = [
        (md5(link), day(day_num), END_OF_TIME, False)
        for link, day_num in [("1-a", 1), ("2-a", 1), ("1-b", 6), ("1-a", 7)]
    ]
    closed_rows = [
        (md5("1-a"), day(1), day(6), True),
        (md5("1-b"), day(6), day(7), True),
    ]
    assert_rows_equal(
        vault.read("es").select("hk_link", "start_date", "end_date", "is_deleted"),
        open_rows + closed_rows,
    )

    vault.load(
        make_timestamped_sources((1, "again", 2)),
        day(20),
        only=["es"],
        full_refresh=["es"],
    )
    assert_rows_equal(vault.read("es").select("hk_link"), [(md5("1-again"),)])
