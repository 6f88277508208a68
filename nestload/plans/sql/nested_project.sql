SELECT property_id, office.id AS office_id, office.photo.href AS office_photo_href, mls.id AS mls_id,
       raw.status AS raw_status, building_size.size AS building_size, building_size.units AS building_units,
       virtual_tour.href AS virtual_tour_href, client_display_flags.presentation_status AS presentation_status
FROM listings
