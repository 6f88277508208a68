SELECT concat_ws('-', address.line, address.city, address.county, address.postal_code) AS address_id,
       ag.id AS agent_id, baths, baths_full, baths_half, beds,
       building_size.size AS building_size, building_size.units AS building_units,
       client_display_flags.flip_the_market_enabled AS flip_the_market_enabled,
       client_display_flags.has_open_house AS has_open_house,
       client_display_flags.has_specials AS has_specials,
       client_display_flags.is_apartmentlist AS is_apartmentlist,
       client_display_flags.is_co_broke_email AS is_co_broke_email,
       client_display_flags.is_co_broke_phone AS is_co_broke_phone,
       client_display_flags.is_co_star AS is_co_star,
       client_display_flags.is_contingent AS is_contingent,
       client_display_flags.is_foreclosure AS is_foreclosure,
       client_display_flags.is_mls_rental AS is_mls_rental,
       client_display_flags.is_new_construction AS is_new_construction,
       client_display_flags.is_new_listing AS is_new_listing,
       client_display_flags.is_new_plan AS is_new_plan,
       client_display_flags.is_office_standard_listing AS is_office_standard_listing,
       client_display_flags.is_pending AS is_pending,
       client_display_flags.is_recently_sold AS is_recently_sold,
       client_display_flags.is_rental_community AS is_rental_community,
       client_display_flags.is_rental_unit AS is_rental_unit,
       client_display_flags.is_short_sale AS is_short_sale,
       client_display_flags.is_showcase AS is_showcase,
       client_display_flags.is_showcase_choice_enabled AS is_showcase_choice_enabled,
       client_display_flags.is_turbo AS is_turbo,
       client_display_flags.lead_form_phone_required AS lead_form_phone_required,
       client_display_flags.presentation_status AS presentation_status,
       client_display_flags.price_change AS price_change,
       client_display_flags.price_reduced AS price_reduced,
       client_display_flags.show_contact_a_lender_in_lead_form AS show_contact_a_lender_in_lead_form,
       client_display_flags.show_veterans_united_in_lead_form AS show_veterans_united_in_lead_form,
       client_display_flags.suppress_map_pin AS suppress_map_pin,
       client_display_flags.suppress_phone_call_lead_event AS suppress_phone_call_lead_event,
       data_source_name, garage, last_update, list_date, list_tracking, listing_id,
       lot_size.size AS lot_size, lot_size.units AS lot_units, mls.id AS mls_id, office.id AS office_id,
       page_no, photo_count, price, price_reduced_date, products, prop_status, prop_type, prop_sub_type,
       property_id, "rank", raw.status AS raw_status, rdc_app_url, rdc_web_url, sold_history, source, tax_history,
       thumbnail, virtual_tour.href AS virtual_tour_href, year_built
FROM (SELECT unnest(agents) AS ag, * FROM listings)
