from dataclasses import replace

import pytest

from tests.support import (
    GHOST_KEY,
    assert_rows_equal,
    to_multiset,
    day,
    make_df,
    md5,
    settings,
)
from vaultweave import (
    RUN_TIME,
    BusinessHub,
    BusinessLink,
    BusinessSatellite,
    Conventions,
    DuplicateKeyError,
    EffectivitySatellite,
    Hub,
    Link,
    MetadataError,
    MultiActiveSatellite,
    Outcome,
    RunFailed,
    Satellite,
    Stage,
    Vault,
    VaultModel,
    tuning,
)
from vaultweave.plans.current_state import merge_current_state
from vaultweave.plans.maintenance import compact_satellite, rehash_satellite
from vaultweave.sources.keyed_table import KeyedTable

STAGE = Stage(
    name="stg",
    source="crm",
    derived={"DV_SOURCE": "!crm", "LAST_UPDATED": RUN_TIME},
    hashed={"HK_X": "ID"},
)
HUB = Hub(name="x_h", stage="stg", key="HK_X", business_key="ID")
SATELLITE = Satellite(
    name="x_s", stage="stg", key="HK_X", hashdiff="HD_X", payload="NAME"
)
EFFECTIVITY = EffectivitySatellite(name="x_es", stage="stg", key="HK_X")
VIEWS = (
    BusinessHub(name="x_bh", hub="x_h", effectivity="x_es"),
    BusinessSatellite(name="x_bs", parent="x_bh", satellite="x_s"),
)
MODEL = VaultModel([STAGE, HUB, SATELLITE, EFFECTIVITY, *VIEWS])
TABLES = ("x_h", "x_s", "x_es")


def crm(*rows):
    return {"crm": make_df("id bigint, name string", rows)}


def current(vault, **options):
    return vault.read("x_bs", **options).select("id", "name")


def snapshot_tables(vault):
    return [to_multiset(vault.read(name)) for name in TABLES]


@pytest.fixture
def open_vault(spark, tmp_path):
    return lambda *models, folder="vault": Vault(
        spark, MODEL.with_models(*models), tmp_path / folder
    )


@pytest.mark.parametrize("small_table_bytes", [0, 10**9])
def test_views_reflect_latest_load_and_support_as_of_reads(
    spark, open_vault, small_table_bytes
):
    vault = open_vault()
    with settings({tuning.SMALL_TABLE_BYTES.setting: small_table_bytes}):
        vault.load(crm((1, "a"), (2, "b"), (4, "d")), day(1))
        assert vault.load(crm((1, "new"), (3, "c"), (4, "d")), day(2)) == dict.fromkeys(
            TABLES, Outcome.LOADED
        )
    assert [vault.read(name).count() for name in TABLES] == [5, 6, 6]
    assert_rows_equal(current(vault), [(1, "new"), (3, "c"), (4, "d")])
    assert_rows_equal(current(vault, as_of=day(1)), [(1, "a"), (2, "b"), (4, "d")])
    vault.create_view("x_bs")
    assert spark.sql("select max(name) from x_bs").first()[0] == "new"


def test_interrupted_run_resumes_from_persisted_state(open_vault):
    first = crm((1, "a"), (2, "b"))
    second = crm((1, "new"), (3, "c"))
    baseline = open_vault(folder="unbroken")
    interrupted = open_vault()
    baseline.load(first, day(1))
    baseline.load(second, day(2))
    interrupted.load(first, day(1))
    interrupted.load(second, day(2), only=["x_h"])
    interrupted.table("x_s").write_files(interrupted.preview("x_s", second, day(2)))

    resumed = open_vault()
    assert list(resumed.load(second, day(2)).values()) == [
        Outcome.ALREADY_LOADED,
        Outcome.LOADED,
        Outcome.LOADED,
    ]
    assert set(resumed.load(first, day(1)).values()) == {Outcome.ALREADY_LOADED}
    assert snapshot_tables(resumed) == snapshot_tables(baseline)


def test_unchanged_snapshot_in_new_run_appends_no_rows(open_vault):
    vault = open_vault()
    vault.load(crm((1, "a")), day(1))
    before = snapshot_tables(vault)
    vault.load(crm((1, "a")), day(2))
    assert snapshot_tables(vault) == before


def test_outdated_snapshot_fails_run_without_deleting_keys(open_vault):
    vault = open_vault()
    vault.load(crm((1, "a")), day(2))
    with pytest.raises(RunFailed, match="later than the run") as exc_info:
        vault.load(crm(), day(1))
    assert exc_info.value.outcomes["x_es"] == Outcome.OUTDATED
    assert_rows_equal(current(vault), [(1, "a")])


def test_failed_table_does_not_block_others_and_can_be_retried(open_vault):
    vault = open_vault(replace(SATELLITE, check_unique=True))
    with pytest.raises(RunFailed) as exc_info:
        vault.load(crm((1, "a"), (1, "b")), day(1))
    assert exc_info.value.outcomes == {
        "x_h": Outcome.LOADED,
        "x_s": Outcome.FAILED,
        "x_es": Outcome.LOADED,
    }
    assert isinstance(exc_info.value.errors["x_s"], DuplicateKeyError)
    assert not vault.has_table("x_s")

    vault.load(crm((1, "a"), (1, "a"), (None, "no key")), day(1))
    assert_rows_equal(current(vault), [(1, "a")])


def test_load_series_skips_failed_table_and_continues_loading_others(open_vault):
    vault = open_vault(replace(SATELLITE, check_unique=True))
    later_runs = [(day(2), crm((1, "b"))), (day(3), crm((1, "b"), (2, "c")))]
    with pytest.raises(RunFailed, match="x_s failed"):
        vault.load_series([(day(1), crm((1, "a"), (1, "twice"))), *later_runs])
    assert [len(vault.table(name).loads()) for name in TABLES] == [3, 0, 3]

    vault.load_series([(day(1), crm((1, "a"))), *later_runs])
    assert_rows_equal(
        vault.read("x_s").select("name"), [(None,), ("a",), ("b",), ("c",)]
    )
    vault.load_series(later_runs, full_refresh=["x_s"])
    assert_rows_equal(
        vault.read("x_s").dropna().select("name", "last_updated"),
        [("b", day(2)), ("c", day(3))],
    )


def test_missing_source_is_skipped_and_can_be_backfilled(open_vault):
    stage_names = ["stg", "stg_shop"]
    shop_stage = replace(STAGE, name="stg_shop", source="shop")
    vault = open_vault(
        shop_stage,
        replace(HUB, stage=stage_names),
        replace(EFFECTIVITY, stage=stage_names),
    )
    outcomes = vault.load({**crm((1, "a")), "shop": None}, day(1))
    assert outcomes == {
        "x_h": Outcome.LOADED,
        "x_s": Outcome.LOADED,
        "x_es": Outcome.NO_DELIVERY,
    }

    vault.load({**crm((1, "a")), "shop": make_df("id bigint", [(2,)])}, day(1))
    assert_rows_equal(vault.read("x_bh").select("id"), [(1,), (2,), (None,)])


def test_delete_guard_rejects_truncated_snapshot_and_logs_every_check(open_vault):
    vault = open_vault(replace(EFFECTIVITY, max_delete_share=0.5))
    snapshots = crm((1, "a"), (2, "b")), crm(), crm((1, "a"))
    outcomes = [
        vault.load(snapshot, day(n), only=["x_es"])["x_es"]
        for n, snapshot in enumerate(snapshots, 1)
    ]
    assert outcomes == [Outcome.LOADED, Outcome.REFUSED, Outcome.LOADED]
    assert_rows_equal(
        vault.guard_log("x_es").read(),
        [
            (day(1), 0, 2, 0, 2, True),
            (day(2), 2, 0, 2, 0, False),
            (day(3), 2, 1, 1, 0, True),
        ],
    )
    assert_rows_equal(
        vault.with_run_times("x_es").where("is_deleted").select("hk_x", "run_time"),
        [(md5(2), day(3))],
    )


def test_full_refresh_replaces_only_specified_tables(open_vault):
    vault = open_vault()
    vault.load(crm((1, "a")), day(1))
    vault.load(crm((2, "b")), day(2), full_refresh=["x_s"])
    assert_rows_equal(vault.read("x_s").select("hk_x"), [(GHOST_KEY,), (md5(2),)])
    assert vault.read("x_h").count() == 3


def test_virtual_view_matches_loaded_view_without_writing(open_vault, tmp_path):
    vault = open_vault()
    sources = crm((1, "a"), (2, "b"))
    virtual_rows = to_multiset(vault.read_virtual("x_bs", sources, day(1)))
    assert not list(tmp_path.iterdir())
    vault.load(sources, day(1))
    assert to_multiset(vault.read("x_bs")) == virtual_rows


def test_table_staged_from_view_loads_after_dependencies_and_is_skipped_on_upstream_failure(
    spark, tmp_path
):
    stage = replace(
        STAGE,
        name="stg_size",
        source="x_bs",
        derived={"size": "length(name)"},
        ghost=False,
    )
    computed = replace(SATELLITE, name="size_s", stage="stg_size", payload="size")
    model = VaultModel(
        [
            stage,
            computed,
            STAGE,
            HUB,
            replace(SATELLITE, check_unique=True),
            EFFECTIVITY,
            *VIEWS,
        ]
    )
    vault = Vault(spark, model, tmp_path, parallel_loads=1)
    assert set(vault.load({"crm": None}, day(0)).values()) == {Outcome.NO_DELIVERY}
    vault.load(crm((1, "abc")), day(1))
    with pytest.raises(RunFailed) as exc_info:
        vault.load(crm((1, "a"), (1, "b")), day(2))
    assert exc_info.value.outcomes["size_s"] == Outcome.HELD_BACK
    assert_rows_equal(vault.read("size_s").select("hk_x", "size"), [(md5(1), 3)])


def test_satellites_support_sub_key_and_business_hub_effectivity_is_optional(
    open_vault,
):
    def make_sources(*rows):
        return {"crm": make_df("id bigint, line int, name string", rows)}

    sub_key_models = (
        replace(model, sub_key="LINE") for model in (SATELLITE, EFFECTIVITY)
    )
    vault = open_vault(*sub_key_models, BusinessHub(name="x_bh", hub="x_h"))
    vault.load(make_sources((1, 1, "a"), (1, 2, "b"), (1, None, "c")), day(1))
    vault.load(make_sources((1, 1, "new"), (1, None, "c")), day(2))
    assert_rows_equal(
        vault.read("x_bs").select("name", "last_updated"),
        [("new", day(2)), ("b", day(1)), ("c", day(1))],
    )
    assert_rows_equal(
        vault.table("x_es").last_load().select("line", "is_deleted"), [(2, True)]
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_load_time_can_use_current_timestamp(open_vault, zone):
    multi_active = MultiActiveSatellite(
        name="x_ms",
        stage="stg",
        key="hk_x",
        multi_active_key="name",
        hashdiff="hd_x_ms",
        payload="id",
    )
    vault = open_vault(
        replace(
            STAGE, derived={"DV_SOURCE": "!crm", "LAST_UPDATED": "current_timestamp()"}
        ),
        multi_active,
    )
    with settings({"spark.sql.session.timeZone": zone}):
        for snapshot in (
            crm((1, "a"), (2, "b")),
            crm((1, "new")),
            crm((1, "new"), (2, "b")),
        ):
            vault.load(snapshot)
    assert_rows_equal(current(vault), [(1, "new"), (2, "b")])
    assert_rows_equal(
        vault.read("x_ms").where("id = 2").select("is_deleted"),
        [(False,), (True,), (False,)],
    )


def test_audit_column_names_are_configurable(spark, tmp_path):
    stage = replace(STAGE, derived={"origin": "!crm", "loaded_at": RUN_TIME})
    conventions = Conventions(
        load_time="LOADED_AT", record_source="ORIGIN", ghost_key="ff" * 16
    )
    vault = Vault(
        spark,
        VaultModel([stage, HUB, SATELLITE, EFFECTIVITY, *VIEWS], conventions),
        tmp_path,
    )
    vault.load(crm((1, "a"), (2, "b")), day(1))
    vault.load(crm((1, "new"), (None, "no key")), day(2))
    assert vault.read("x_bs").columns == ["hk_x", "id", "name", "loaded_at", "origin"]
    assert_rows_equal(vault.read("x_bs"), [(md5(1), 1, "new", day(2), "crm")])


def test_unchanged_keys_get_no_new_version_after_rehash(open_vault):
    case_sensitive_vault = open_vault(replace(SATELLITE, case_sensitive=True))
    case_sensitive_vault.load(crm((1, "A")), day(1), only=["x_s"])
    case_sensitive_vault.load(crm((1, "a")), day(2), only=["x_s"])

    vault = open_vault()
    assert rehash_satellite(vault, "x_s").where("is_changed").count() == 1
    assert rehash_satellite(vault, "x_s").where("is_changed").count() == 0
    assert_rows_equal(vault.preview("x_s", crm((1, "a")), day(3)), [])
    compact_satellite(vault, "x_s")
    assert vault.read("x_s").dtypes == vault.preview("x_s", crm(), day(3)).dtypes
    assert_rows_equal(vault.read("x_s").select("name"), [(None,), ("A",)])


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merged_state_matches_view_with_and_without_broadcast(
    spark, open_vault, tmp_path, broadcast_keys
):
    vault = open_vault()
    state = KeyedTable(spark, str(tmp_path / "state"), "hk_x")
    vault.load(crm((1, "a"), (2, "b"), (3, "c")), day(1))
    state.replace(vault.read("x_bs"))
    vault.load(crm((1, "a"), (2, "new"), (4, "d")), day(2))
    with settings({tuning.MAX_BROADCAST_KEYS.setting: broadcast_keys}):
        merge_current_state(vault, "x_bs", state)
        merge_current_state(vault, "x_bs", state)
    assert_rows_equal(state.read(), vault.read("x_bs"))
    actions_df = state.last_changes().select("id", "dv_action")
    assert_rows_equal(
        actions_df, [(1, None), (2, "update"), (3, "delete"), (4, "insert")]
    )


@pytest.mark.parametrize(
    "faulty",
    [
        replace(STAGE, source="missing"),
        replace(SATELLITE, payload="missing"),
        replace(HUB, business_key="missing"),
    ],
)
def test_missing_source_or_column_fails_before_writing(open_vault, tmp_path, faulty):
    with pytest.raises(MetadataError, match="missing"):
        open_vault(faulty).load(crm((1, "a")), day(1))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "faulty",
    [
        replace(HUB, stage="missing"),
        replace(HUB, stage=[]),
        replace(HUB, stage="x_s"),
        replace(STAGE, source="stg"),
        replace(STAGE, source="x_bs"),
        replace(EFFECTIVITY, key="hk_other"),
        replace(EFFECTIVITY, locate_by="id"),
        BusinessHub(name="x_bh", hub="x_s", effectivity="x_es"),
        BusinessSatellite(name="x_bs", parent="x_bs", satellite="x_s"),
        BusinessLink(name="x_bl", link="x_l", effectivity="x_es", hubs=["x_bh"]),
    ],
)
def test_inconsistent_models_are_rejected(faulty):
    link = Link(name="x_l", stage="stg", key="hk_x", hub_keys="hk_other")
    with pytest.raises(MetadataError):
        MODEL.with_models(link, faulty)


@pytest.mark.parametrize(
    "options",
    [
        {"stage": ["a", "b"]},
        {"exclude": "other"},
        {"intake": "unknown"},
        {"intake": "sequence"},
    ],
)
def test_satellite_rejects_invalid_metadata(options):
    with pytest.raises(MetadataError):
        replace(SATELLITE, **options)
