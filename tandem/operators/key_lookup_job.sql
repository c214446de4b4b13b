SELECT q.request_id, q.key, s.result FROM lookup_requests q JOIN snapshot s ON q.key = s.key
