-- uses: programme_sales
SELECT * EXCLUDE (loyalty, campaign) FROM programme_sales WHERE loyalty OR campaign
