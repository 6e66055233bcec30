-- uses: collect_auctions
SELECT * FROM collect_auctions
