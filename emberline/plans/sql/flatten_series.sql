{{message_rows}}
