from plantseries.operators import catalog as tags
from plantseries.operators import renames
from plantseries.profiles import SOLAR, TRACKER, WIND
from tests.builders import SERVER, catalog, channels, make_df, collect_sorted_rows


def tag_map(spark, profile, *mappings):
    return renames.build_tag_map(
        make_df(
            spark, "tag_map", [(n, profile, *pair) for n, pair in enumerate(mappings)]
        )
    )


def test_tags_resolve_case_insensitively_to_lowest_point_id(spark):
    catalog_df = catalog(spark, "ØRV.kw", "Ørv.KW", "A_B")
    tags_df = make_df(
        spark,
        "server_name string, tag_name string",
        [(SERVER, "Ørv.KW"), (SERVER, "A%B"), (None, "A_B"), ("SRV", "A_B")],
    )
    assert collect_sorted_rows(
        tags.resolve_tags(tags_df, catalog_df), "tag_name", "point_name", "n_matches"
    ) == [("Ørv.KW", "ØRV.kw", 2)]
    assert collect_sorted_rows(tags.missing_tags(tags_df, catalog_df)) == [
        ("", "A_B"),
        ("SRV", "A_B"),
        (SERVER, "A%B"),
    ]


def test_resolves_qualified_paths(spark):
    expected = {
        r"\\srv\a\b": ("found", "A/B"),
        "//srv/a/b": ("found", "A/B"),
        r"\\other\A/B": ("not_found", None),
        r"\\\A": ("malformed", None),
        "//srv/": ("malformed", None),
        "A": ("malformed", None),
        None: ("malformed", None),
    }
    paths_df = make_df(spark, "path_text string", [(path,) for path in expected] * 2)
    resolved = tags.resolve_paths(paths_df, catalog(spark, "A/B", "a\\b")).collect()
    assert len(resolved) == len(expected)
    assert {
        row.path_text: (row.lookup_status, row.point_name) for row in resolved
    } == expected


def test_search_treats_only_asterisk_as_wildcard(spark):
    names = ["P.INV_1.kW", "P.INVX1.kW", "PX.SOC%", "P.A[2]", "P\\Q", "Q", "Süd\n.x"]
    searches = {
        (None, "p.inv_1.*", None, None): names[:1],
        (None, "*%", None, None): ["PX.SOC%"],
        (None, "*[2]", None, None): ["P.A[2]"],
        (None, "p\\q", None, None): ["P\\Q"],
        (None, "q", None, None): ["Q"],
        (None, "?", None, None): [],
        (None, "SÜD*x", None, None): ["Süd\n.x"],
        (None, "p*i*1*w", None, None): names[:2],
        (None, None, "p", None): [*names[:2], "P.A[2]"],
        (None, None, "P.INV", None): [],
        (SERVER, "*kw", "p", "x1"): ["P.INVX1.kW"],
        (None, None, None, "*"): [],
        (SERVER, "", "", ""): names,
        ("", None, None, None): names,
        ("SRV", "*inv*", None, None): [],
    }
    matches_df = tags.search_tags(
        catalog(spark, *names),
        make_df(spark, "tag_searches", [(n, *s) for n, s in enumerate(searches)]),
    )
    expected = sorted(
        (n, name) for n, matches in enumerate(searches.values()) for name in matches
    )
    assert collect_sorted_rows(matches_df, "search_id", "tag_name") == expected


def test_display_name_includes_server_only_for_multi_server_results(spark):
    schema = "search_id long, point_id long, server_name string, tag_name string"
    matches_df = make_df(
        spark, schema, [(1, 1, "a", "X/Y"), (2, 1, "a", "X/Y"), (2, 2, "b", "Z")]
    )
    assert collect_sorted_rows(
        tags.tag_paths(matches_df), "search_id", "leaf_name", "display_name"
    ) == [
        (1, "Y", "X/Y"),
        (2, "Y", "a\\X/Y"),
        (2, "Z", "b\\Z"),
    ]


def test_duplicate_attributes_keep_last_value_even_if_null(spark):
    attributes = [("Span", "1"), None, (None, "x"), ("SPAN", None), ("zero", "0")]
    catalog_df = make_df(
        spark,
        "tag_catalog",
        [{"point_id": 1, "point_attributes": attributes}, {"point_id": 2}],
    )
    enriched_df = tags.with_tag_attributes(catalog_df, catalog_df, ["span", "zero"])
    assert collect_sorted_rows(
        enriched_df, "point_id", "attr_span", "attr_zero", "n_attributes"
    ) == [
        (1, None, "0", 2),
        (2, None, None, 0),
    ]


def test_tag_sets_combine_with_list_and_set_semantics(spark):
    base_df, added_df, removed_df = (
        make_df(spark, "point_id long", [(n,) for n in ids])
        for ids in ([1, 2], [2, 2, 3], [2, 3, 4])
    )
    assert collect_sorted_rows(
        tags.combine_tag_sets(base_df, added_df, removed_df)
    ) == [
        (1, 1, 0, 1, True),
        (2, 1, 2, 2, False),
        (3, 0, 1, 0, False),
    ]


def test_rename_uses_last_valid_mapping_and_is_not_transitive(spark, any_size):
    mappings = [
        ("a", "x"),
        ("a", "y"),
        ("a", ""),
        ("y", "z"),
        ("B", "other case"),
        (None, "n"),
    ]
    channels_df = channels(spark, ["a", "b", "y", "z"]).union(
        channels(spark, ["a"], "tracker")
    )
    renamed_df = renames.rename_tags(
        channels_df,
        tag_map(spark, "solar", *mappings).union(tag_map(spark, "tracker", *mappings)),
    )
    assert collect_sorted_rows(renamed_df.drop("plant_name", "asset_name")) == [
        ("solar", "a", "y", True, False),
        ("solar", "b", "b", False, False),
        ("solar", "y", "z", True, True),
        ("solar", "z", "z", False, True),
        ("tracker", "a", "a", False, False),
    ]


def test_column_names_prefer_mapping_for_suffixed_tag(spark):
    def get_column_names(profile):
        tag_map_df = tag_map(spark, profile.name, ("KW", "Power"), ("KW_Max", "Peak"))
        return collect_sorted_rows(
            renames.label_statistics(
                channels(spark, ["ST", "KW"], profile.name), tag_map_df, profile
            ),
            "column_name",
        )

    assert get_column_names(WIND) == [
        "Peak",
        "Power_Avg",
        "Power_Min",
        "Power_StD",
        "ST_Avg",
    ]
    assert get_column_names(SOLAR) == ["Power", "ST"]
    assert get_column_names(TRACKER) == ["KW", "ST"]


def test_resolves_rename_chains_and_detects_cycles(spark):
    mappings = [
        ("a", "b"),
        ("b", "c"),
        ("c", "c"),
        ("into", "x"),
        ("x", "y"),
        ("y", "x"),
    ]
    resolved_df = renames.resolve_rename_chains(
        tag_map(spark, "solar", *mappings).union(tag_map(spark, "wind", ("c", "d")))
    )
    assert collect_sorted_rows(resolved_df) == [
        ("solar", "a", "c", 2, False),
        ("solar", "b", "c", 1, False),
        ("solar", "c", "c", 0, False),
        ("solar", "into", None, None, True),
        ("solar", "x", None, None, True),
        ("solar", "y", None, None, True),
        ("wind", "c", "d", 1, False),
    ]
