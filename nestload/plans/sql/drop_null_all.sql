SELECT office.advertiser_id AS advertiser_id, office.email AS email, office.href AS website,
       office.id AS office_id, office.name AS name, office.photo.href AS photo_href,
       CAST(len(office.phones) AS INTEGER) AS phone_count
FROM listings
WHERE NOT (office.advertiser_id IS NULL AND office.email IS NULL AND office.href IS NULL AND office.id IS NULL
           AND office.name IS NULL AND office.phones IS NULL AND office.photo.href IS NULL)
