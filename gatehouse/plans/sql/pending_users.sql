-- The approval queue.
SELECT id, full_name, email, created_at FROM portal_users WHERE status = 'pending'
