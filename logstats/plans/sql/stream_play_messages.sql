SELECT msg_partition, "offset", key, value FROM topic_messages WHERE topic = 'plays'
