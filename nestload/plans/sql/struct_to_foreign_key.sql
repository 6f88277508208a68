SELECT property_id, mls.id AS mls_id, office.id AS office_id, price FROM listings
