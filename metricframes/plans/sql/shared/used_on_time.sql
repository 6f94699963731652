-- The counted observations that arrived within ten seconds.
select * from {{used}} where epoch_us(received_at) - t <= 10000000
