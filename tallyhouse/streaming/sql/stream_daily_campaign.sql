-- However the rows arrive, the stream ends where a full build does.
SELECT * FROM int_campaign_performance
