-- Every message with its payload as text, which is null unless the bytes are UTF-8.
SELECT *, try(decode(payload)) AS text FROM event_messages
