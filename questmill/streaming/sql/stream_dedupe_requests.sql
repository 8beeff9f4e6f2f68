WITH RECURSIVE requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at)) AS requested_at, url, path
    FROM icon_requests
), accepted(request_id, requested_at, url) AS (
    SELECT min(request_id), arg_min(requested_at, request_id), url FROM requests GROUP BY url
    UNION ALL
    SELECT min(r.request_id), arg_min(r.requested_at, r.request_id), r.url
    FROM accepted a JOIN requests r ON r.url = a.url
    WHERE r.request_id > a.request_id AND r.requested_at >= a.requested_at + INTERVAL 60 SECOND
    GROUP BY r.url
)
SELECT * FROM requests WHERE request_id IN (SELECT request_id FROM accepted)
