SELECT DISTINCT t.office_id, t.advertiser_id
FROM (SELECT DISTINCT office.id AS office_id, office.advertiser_id AS advertiser_id FROM listings
      WHERE batch_date < DATE '2022-04-15') t
JOIN (SELECT DISTINCT office.id AS office_id, office.advertiser_id AS advertiser_id FROM listings
      WHERE batch_date >= DATE '2022-04-15') u
  ON t.office_id IS NOT DISTINCT FROM u.office_id AND t.advertiser_id IS NOT DISTINCT FROM u.advertiser_id
