from tailmark.cli import main

main()
