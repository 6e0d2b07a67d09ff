'^[\s\pZ\x0b\x85]+|[\s\pZ\x0b\x85]+$'
