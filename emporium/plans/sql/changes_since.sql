-- uses: change_manifest
-- Without a watermark, every order manifest entry.
SELECT * FROM change_manifest
