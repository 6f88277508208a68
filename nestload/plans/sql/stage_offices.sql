SELECT advertiser_id, email, website, office_id, name, photo_href
FROM (SELECT DISTINCT office.advertiser_id AS advertiser_id, office.email AS email, office.href AS website,
             office.id AS office_id, office.name AS name, office.phones AS phones, office.photo.href AS photo_href
      FROM listings WHERE len(agents) > 0)
WHERE NOT (advertiser_id IS NULL AND email IS NULL AND website IS NULL AND office_id IS NULL AND name IS NULL
           AND phones IS NULL AND photo_href IS NULL)
