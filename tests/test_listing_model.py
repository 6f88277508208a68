"""Normalisation of listings into the staging tables, on hand-built edge cases."""

from __future__ import annotations

from nestload.plans import listing_model as model
from tests.listing_rows import listing, listings_frame


def _props(spark, rows):
    return model.stage_properties(model.listing_base(listings_frame(spark, rows)))


def test_agents_null_empty_or_two(spark):
    two = [{"id": "a1", "name": "Ann"}, {"id": "a2", "name": "Bob"}]
    assert _props(spark, [listing(agents=None)]).count() == 0
    assert _props(spark, [listing(agents=[])]).count() == 0
    assert _props(spark, [listing(agents=two)]).count() == 2


def test_address_id_skips_null_county_and_addresses_rejects_it(spark):
    rows = [listing(address={"line": "1 Elm St", "city": "Ames", "county": None, "postal_code": "50010"})]
    base = model.listing_base(listings_frame(spark, rows))
    assert model.stage_properties(base).first().address_id == "1 Elm St-Ames-50010"
    assert model.stage_addresses(base).count() == 0


def test_null_address_gives_empty_key(spark):
    assert _props(spark, [listing(address=None)]).first().address_id == ""


def test_neighborhood_ids_joined(spark):
    cases = [[{"id": "a"}, {"id": "b"}], [{"id": "a"}, {"id": None}], [], None]
    rows = [
        listing(address={"line": f"{i} Elm St", "city": "c", "county": "k", "postal_code": "p", "neighborhoods": n})
        for i, n in enumerate(cases)
    ]
    base = model.listing_base(listings_frame(spark, rows))
    got = {r.address_line: r.neighborhoods for r in model.stage_addresses(base).collect()}
    assert got == {"0 Elm St": "a|b", "1 Elm St": "a|null", "2 Elm St": None, "3 Elm St": None}


def test_photo_columns_bound_by_name(spark):
    rows = [listing()]
    photo = model.stage_photos(model.listing_base(listings_frame(spark, rows))).first()
    assert (photo.title, photo.type, photo.tag) == ("Front", "jpg", "yard")


def test_untagged_photos_dropped(spark):
    rows = [listing(photos=[{"href": "a", "tags": []}, {"href": "b", "tags": None}, {"href": "c"}])]
    assert model.stage_photos(model.listing_base(listings_frame(spark, rows))).count() == 0


def test_office_with_only_phones(spark):
    rows = [listing(office={"phones": [{"number": "555-0199"}]})]
    base = model.listing_base(listings_frame(spark, rows))
    offices = model.stage_offices(base).collect()
    assert len(offices) == 1 and all(v is None for v in offices[0])
    phones = model.stage_phones(base).collect()
    assert [(p.office_id, p.number) for p in phones] == [(None, "555-0199")]


def test_staging_columns_match_declared_schemas(spark):
    base = model.listing_base(listings_frame(spark, [listing()]))
    for table, build in model.STAGE_BUILDERS.items():
        assert build(base).columns == model.staging_schema(table).fieldNames(), table


def test_listing_base_rows_match_listing_agent_pairs(spark):
    from collections import Counter

    import duckdb

    from nestload import entrypoints
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    expected = duckdb.connect().execute(
        f"""SELECT property_id, ag.id, concat_ws('-', address.line, address.city, address.county, address.postal_code),
                   building_size.size, raw.status, client_display_flags.is_pending
            FROM (SELECT unnest(agents) AS ag, * FROM read_parquet('{folder}/listings.parquet'))"""
    ).fetchall()
    base = entrypoints.listing_base(spark, folder).selectExpr(
        "property_id", "agent.id", "address.id", "building_size", "raw_status", "is_pending"
    )
    assert Counter(map(tuple, base.collect())) == Counter(expected)
