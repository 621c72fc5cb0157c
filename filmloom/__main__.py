from filmloom.cli import main

main()
